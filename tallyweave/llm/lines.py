"""Removing lines that repeat across a corpus, exactly or nearly. Built-in functions only.

A line is read as its words: runs of letters, marks and digits, in lower case. Two lines are linked
if few word edits turn one into the other. Of each connected group the first occurrence stays.

Exact copies collapse before anything is paired. The others are dealt into buckets by their rarest
runs of words, where all similar lines are bound to meet. Each line that meets a possible partner is
verified against the leaders of those buckets and of its SimHash buckets, and only the candidates
that still lie in different groups after that are paired at all. That gives the groups of all links,
while a cloud of near copies costs a few checks per line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.corpus import select_keyed_rows, settled
from tallyweave.llm.line_filters import NgramOrder, may_be_similar, compute_sketches
from tallyweave.llm.line_similarity import (
    FINGERPRINT_BITS,
    WORD_PATTERN,
    is_edit_similar,
    with_simhash,
    hash_words,
    normalize_line,
)
from tallyweave.llm.pigeonhole import buckets, build_table_masks
from tallyweave.operators.bloom import bloom_anti_join, bloom_semi_join
from tallyweave.operators.components import component_roots
from tallyweave.operators.rows import union_all
from tallyweave.operators.skew import (
    find_hot_keys,
    salted_lookup_join,
    with_group_stats,
)
from tallyweave.session import configured, shuffle_partitions
from tallyweave.workspace import LoopState, materialize

# The commonest line of a bucket is the likeliest partner.
_LINE_SUMMARY_COLUMNS = ("copies", "line_hash", "sketch")
# The working tables hold hashes, for which a dictionary takes long to build and saves little.
_DISABLE_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}
# Runs outweigh the text, so they are shuffled in parts, of which one is on disk at a time.
_NGRAM_SPLITS = 2
_WORDS_PER_TASK = 2_000_000
_EARLIER_BUCKETS = 6
_PAIR_COLUMNS = ("line_hash", "partner")


@dataclass(frozen=True)
class LineMatchConfig:
    """When two lines are linked.

    One minus their word edit distance over the longer length must reach ``similarity``. The other
    settings choose pairs to try first, and never change the result: those whose 63-bit SimHash
    fingerprints are equal in all but ``radius`` of ``blocks`` blocks, and differ in ``max_bits``
    at most.
    """

    blocks: int = 5
    radius: int = 3
    max_bits: int = 7
    similarity: float = 0.8


def duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """The ``doc_id`` and ``line_no``, from 0, of each line that ``remove_duplicate_lines`` cuts."""
    removed = _materialize_line_removals(docs, matching)
    return removed.select("document.doc_id", F.explode("removed").alias("line_no"))


def remove_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Every row of ``docs``, with the duplicate lines cut from its ``text``.

    Lines end at line feeds. The occurrence that stays is the earliest of the first document. Lines
    without a word always stay, so null and empty texts come back as they are. A text that loses all
    its lines becomes empty. Repeated rows are one document and get the same result. ``n_lines`` and
    ``n_removed_lines`` are added, in place of any columns of those names.
    """
    row = F.col("row").withField("n_lines", F.col("n_lines"))
    row = row.withField("n_removed_lines", F.col("n_removed_lines"))
    return _apply_line_removals(docs, matching).select(row.alias("row")).select("row.*")


def drop_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """``remove_duplicate_lines`` without its counts, and without the rows that lose all words."""
    is_hollow = (F.col("n_removed_lines") > 0) & ~F.col("row.text").rlike(WORD_PATTERN)
    return _apply_line_removals(docs, matching).filter(~is_hollow).select("row.*")


def _apply_line_removals(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    removals = _materialize_line_removals(docs, matching)
    lines = F.col("lines")
    removed = F.col("removed")
    text = F.col("row.text")
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    shortened = F.array_join(F.transform(staying, lambda number: lines[number]), "\n")
    outcome = F.struct(
        F.col("row").withField("text", F.coalesce(shortened, text)).alias("row"),
        F.when(text != "", F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(removed), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )
    joined = select_keyed_rows(docs).join(removals, "document", "left")
    # As a generator the text is rebuilt once, even if a filter then looks at it.
    return joined.withColumn("lines", F.split(text, "\n")).select(
        F.inline(F.array(outcome))
    )


def _materialize_line_removals(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    with configured(docs.sparkSession, _DISABLE_DICTIONARY_CONF):
        return settled(
            docs, partial(_find_line_removals, docs, matching), "duplicate-lines"
        )


def _find_line_removals(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """The numbers of the lines ``removed`` from each ``document`` that loses any.

    A ``line`` is the place of an occurrence, and the smallest of a group stays. The search names a
    distinct line by its ``line_hash``, which is cheaper to move and to compare.
    """
    masks = build_table_masks(FINGERPRINT_BITS, matching.blocks, matching.radius)
    texts = select_keyed_rows(docs).select("document", "row.text")
    lines = LoopState(_extract_line_occurrences(texts), "lines")
    order = NgramOrder.counted_in(lines.rows, matching.similarity)
    copies = materialize(_find_duplicates_by_key(lines.rows, "line_hash"), "copies")
    # Written once, the first occurrences need no new broadcast of the copies for each use.
    lines.replace(
        _with_rank_columns(
            bloom_anti_join(lines.rows.drop("bytes"), copies, "line"), order
        )
    )
    firsts = lines.rows.filter(F.isnotnull("rank_limit"))
    shared, hot = _find_shared_buckets(firsts, order)
    sketched = materialize(compute_sketches(firsts), "sketches")
    crowded = materialize(
        _find_candidate_buckets(shared, sketched, matching).union(hot), "buckets"
    )
    occurrences = firsts.select(*copies.columns).union(copies)
    lines.replace(_group_candidates_by_document(occurrences, sketched, crowded))
    suspects = materialize(_load_candidate_lines(lines.rows, texts), "suspects")

    likely = _likely_pairs(suspects, crowded, masks, matching)
    roots = component_roots(_verified(likely, suspects, matching))
    remaining = _find_cross_group_pairs(suspects, crowded, roots, matching)
    bridges = materialize(_verified(remaining, suspects, matching), "bridges")
    if not bridges.isEmpty():
        roots = _merge_roots(roots, component_roots(bridges))

    removed = copies.select("line").union(_find_near_duplicate_lines(suspects, roots))
    return removed.groupBy("line.document").agg(
        F.collect_set("line.line_no").alias("removed")
    )


def _extract_line_occurrences(texts: DataFrame) -> DataFrame:
    """Each ``line`` with words, its ``wording``, and the ``line_hash`` and ``bytes`` of that."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    return (
        # As a generator the words are read once, and not again for each use.
        lines.withColumn("wording", F.explode(F.array(normalize_line(F.col("text")))))
        .filter(F.col("wording") != "")
        .select(
            F.struct("document", "line_no").alias("line"),
            F.xxhash64("wording").alias("line_hash"),
            F.octet_length("wording").alias("bytes"),
            "wording",
        )
    )


def _with_rank_columns(firsts: DataFrame, order: NgramOrder) -> DataFrame:
    """Replace ``wording`` by ``codes``, ``rank_limit``, ``size`` and an ``occurrence`` number."""
    ranked = order.with_rank_limit(order.with_codes(firsts)).withColumn(
        "size", F.size("codes")
    )
    return ranked.withColumn("occurrence", F.monotonically_increasing_id())


def _find_shared_buckets(
    firsts: DataFrame, order: NgramOrder
) -> tuple[DataFrame, DataFrame]:
    """Each ``bucket`` that a ``line_hash`` shares with another: the ordinary ones, and the hot.

    Most runs occur once, so they are weeded out before any sketch is moved.
    """
    members = order.buckets(firsts)
    hot = find_hot_keys(members.distinct(), F.col("bucket"), ["line_hash"])
    (words,) = firsts.agg(F.sum("size")).first()
    tasks = max(
        shuffle_partitions(firsts.sparkSession), (words or 0) // _WORDS_PER_TASK
    )
    ends = F.min("line_hash"), F.max("line_hash")
    # Near copies meet in many buckets. Named after their members, those become one.
    name = F.when(ends[0] != ends[1], F.xxhash64(*ends, F.bit_xor("line_hash")))

    def shared_in(part: int) -> DataFrame:
        dealt = members.filter(
            (F.pmod("bucket", _NGRAM_SPLITS) == part) & ~hot.holds_row()
        )
        dealt = dealt.repartition(tasks, "bucket")
        names = (
            dealt.groupBy("bucket").agg(name.alias("name")).filter(F.isnotnull("name"))
        )
        named = dealt.join(names.hint("shuffle_hash"), "bucket")
        return materialize(
            named.select("line_hash", F.col("name").alias("bucket")), "shared"
        )

    return (
        union_all(map(shared_in, range(_NGRAM_SPLITS))),
        members.filter(hot.holds_row()).distinct(),
    )


def _find_candidate_buckets(
    shared: DataFrame, sketched: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Each shared ``bucket`` in which a ``line_hash`` meets a possible partner."""
    sharing = shared.repartition("line_hash").distinct().join(sketched, "line_hash")
    is_other = F.col("own.line_hash") != F.col("other.line_hash")
    met = _meet(sharing, sharing, ["bucket"], is_other, "semi", matching)
    # Rid of the lines that were in them by chance, more buckets become one.
    name = F.bit_xor("line_hash").over(Window.partitionBy("bucket"))
    return met.select("line_hash", name.alias("bucket")).distinct()


def _group_candidates_by_document(
    occurrences: DataFrame, sketched: DataFrame, crowded: DataFrame
) -> DataFrame:
    """The distinct lines that need verifying, as ``wanted`` from their first ``document``."""
    lines = (
        bloom_semi_join(occurrences, crowded, F.col("line_hash"))
        .groupBy("line_hash")
        .agg(F.min("line").alias("line"), F.count("*").alias("copies"))
        .join(crowded, "line_hash", "semi")
        .join(bloom_semi_join(sketched, crowded, F.col("line_hash")), "line_hash")
    )
    wanted = F.collect_list(F.struct("line", *_LINE_SUMMARY_COLUMNS))
    return lines.groupBy("line.document").agg(wanted.alias("wanted"))


def _load_candidate_lines(by_document: DataFrame, texts: DataFrame) -> DataFrame:
    """The wanted lines, with their ``words`` read back from the documents."""

    def with_words(line: Column) -> Column:
        return line.withField(
            "words", hash_words(F.col("lines")[line["line"]["line_no"]])
        )

    return (
        bloom_semi_join(texts, by_document, F.col("document.text_hash"))
        .dropDuplicates(["document"])
        .join(by_document, "document")
        # As a generator the text is split once, and not again for each wanted line.
        .withColumn("lines", F.explode(F.array(F.split("text", "\n"))))
        .select(F.inline(F.transform("wanted", with_words)))
    )


def _likely_pairs(
    suspects: DataFrame, crowded: DataFrame, masks: list[int], matching: LineMatchConfig
) -> DataFrame:
    """Pair each line with the commonest line of each of its buckets, if that is close.

    A cloud of near copies may drift out of that line's reach. So a line that is not well within
    reach is also paired with the next shorter one.
    """
    suspects = suspects.drop("line")
    marked = with_simhash(
        suspects.withColumn("words", F.array_distinct("words")), "words"
    )
    by_bits = marked.select("*", buckets("fingerprint", masks))
    by_runs = suspects.drop("words").join(crowded, "line_hash")
    members = materialize(
        by_bits.unionByName(by_runs, allowMissingColumns=True), "members"
    )
    leader = {"leader": F.max(F.struct(*_LINE_SUMMARY_COLUMNS, "fingerprint"))}
    bits_apart = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("leader.fingerprint"))
    )
    hot = find_hot_keys(members, F.col("bucket"), ["line_hash"])
    bucket = Window.partitionBy(
        "bucket", *([hot.own_slice(["line_hash"])] if hot else [])
    )
    by_size = bucket.orderBy("sketch.size", "line_hash")

    def is_close(other: str, similarity: float = matching.similarity) -> Column:
        return may_be_similar(F.col("sketch"), F.col(other)["sketch"], similarity)

    drifts = F.isnull("fingerprint") & ~is_close(
        "leader", (1 + matching.similarity) / 2
    )
    partners = F.array(
        F.when(is_close("leader"), F.col("leader.line_hash")),
        F.when(drifts & is_close("shorter"), F.col("shorter.line_hash")),
    )
    return (
        with_group_stats(members, ["bucket"], leader, ["line_hash"])
        .filter(F.isnull("fingerprint") | (bits_apart <= matching.max_bits))
        .withColumn("shorter", F.lag(F.struct("line_hash", "sketch")).over(by_size))
        .select("line_hash", F.explode(partners).alias("partner"))
        .filter(F.col("line_hash") != F.col("partner"))
        # Proposed from both of its ends, a pair is still verified once.
        .select(F.greatest(*_PAIR_COLUMNS), F.least(*_PAIR_COLUMNS))
        .toDF(*_PAIR_COLUMNS)
        .distinct()
        .withColumns({"from": F.col("line_hash"), "to": F.col("partner")})
    )


def _find_cross_group_pairs(
    suspects: DataFrame, crowded: DataFrame, roots: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Every pair of possible partners in a bucket that the links so far do not connect.

    The lines of a bucket's largest group are not compared with each other. Lines that are nearly
    similar share many buckets, so a pair is left out where it is known to share an earlier one.
    """
    rooted = suspects.join(roots.toDF("line_hash", "root"), "line_hash", "left")
    rooted = rooted.select(
        "line_hash", "sketch", F.coalesce("root", "line_hash").alias("root")
    )
    rooted = materialize(rooted, "groups")
    weighed = with_group_stats(
        rooted, ["root"], {"weight": F.count("*")}, ["line_hash"]
    )
    rank = F.struct("weight", "root").alias("rank")
    members = weighed.join(crowded, "line_hash").select(
        "bucket", "line_hash", "sketch", rank
    )
    ends = {"smallest": F.min("rank"), "largest": F.max("rank"), "crowd": F.count("*")}
    members = with_group_stats(
        materialize(members, "members"), ["bucket"], ends, ["line_hash"]
    )
    in_order = Window.partitionBy("line_hash").orderBy("crowd", "bucket")
    earlier = F.array(
        *(F.lag("bucket", n + 1).over(in_order) for n in range(_EARLIER_BUCKETS))
    )
    mixed = members.filter("smallest != largest").withColumn(
        "earlier", F.array_compact(earlier)
    )
    own = materialize(mixed.drop("smallest", "crowd"), "members")
    other = own.filter(F.col("rank") != F.col("largest"))
    keys = ["bucket"]
    if hot := find_hot_keys(own, F.col("bucket"), ["line_hash"]):
        own = own.withColumn("slice", hot.own_slice(["line_hash"]))
        other = other.withColumn("slice", hot.every_slice())
        keys = ["bucket", "slice"]
    is_due = F.col("own.rank") > F.col("other.rank")
    is_due &= ~F.arrays_overlap("own.earlier", "other.earlier")
    return (
        _meet(own, other, keys, is_due, "inner", matching)
        .select("own.line_hash", "other.line_hash", "own.rank.root", "other.rank.root")
        .toDF(*_PAIR_COLUMNS, "from", "to")
        .distinct()
    )


def _meet(
    own: DataFrame,
    other: DataFrame,
    keys: list[str],
    condition: Column,
    how: str,
    matching: LineMatchConfig,
) -> DataFrame:
    """Join a bucket's ``own`` members with those ``other`` ones that may be similar."""
    meets = [F.col(f"own.{key}") == F.col(f"other.{key}") for key in keys]
    is_close = may_be_similar(
        F.col("own.sketch"), F.col("other.sketch"), matching.similarity
    )
    other = other.hint("merge").alias("other")
    return own.alias("own").join(other, [*meets, is_close, condition], how)


def _verified(
    pairs: DataFrame, suspects: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """The link ``from``, ``to`` of each pair whose ``line_hash`` and ``partner`` are similar."""
    words = suspects.select("line_hash", "words")
    compared = pairs.join(words, "line_hash").join(
        words.toDF("partner", "other_words"), "partner"
    )
    is_similar = is_edit_similar(
        F.col("words"), F.col("other_words"), matching.similarity
    )
    return compared.filter(is_similar).select("from", "to")


def _merge_roots(roots: DataFrame, roots_of_roots: DataFrame) -> DataFrame:
    """Point each ``node`` at the ``root`` of its root, where that has one."""
    onward = salted_lookup_join(
        roots, roots_of_roots.toDF("root", "onward"), ["root"], identity=["node"]
    )
    return roots_of_roots.union(onward.select("node", F.coalesce("onward", "root")))


def _find_near_duplicate_lines(suspects: DataFrame, roots: DataFrame) -> DataFrame:
    """Each ``line`` of a group but its earliest."""
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "line_hash", "root"
    )
    placed = materialize(
        suspects.join(members, "line_hash").select("line", "root"), "groups"
    )
    return _find_duplicates_by_key(placed, "root").select("line")


def _find_duplicates_by_key(lines: DataFrame, key: str) -> DataFrame:
    """Each ``line`` that has the same ``key`` as an earlier one, and that key."""
    placed = with_group_stats(
        lines.select("line", key), [key], {"first": F.min("line")}, ["line"]
    )
    return placed.filter(F.col("line") != F.col("first")).select("line", key)
