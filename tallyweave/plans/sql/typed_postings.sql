-- Postings with their cells read; an unreadable amount is still null.
SELECT row_id, trimmed(target_number) AS target_number, read_number(digits) AS settl_amount,
       read_day_first(moment) AS trans_date, trimmed(trans_type) AS trans_type
FROM (SELECT *, translate(trimmed(settl_amount), ',"', '') AS digits, trimmed(trans_date) AS moment
      FROM cms_raw)
