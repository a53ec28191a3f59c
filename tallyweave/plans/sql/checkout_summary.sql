SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Total rows', 'Approved capture amount', 'Approved refund amount',
               'Net settlement amount', 'Unmatched capture payments',
               'Unmatched refund payments']) AS particulars,
       unnest([actions, captured, refunded, captured - refunded, only_captured,
               only_refunded])::DECIMAL(30, 4) AS value
FROM (SELECT count(*) AS actions,
             coalesce(sum(amount) FILTER (is_approved AND action_type = 'Capture'), 0) AS captured,
             coalesce(sum(amount) FILTER (is_approved AND action_type = 'Refund'), 0) AS refunded,
             (SELECT count(*) FROM unmatched_payments WHERE side = 'capture') AS only_captured,
             (SELECT count(*) FROM unmatched_payments WHERE side = 'refund') AS only_refunded
      FROM checkout_clean)
