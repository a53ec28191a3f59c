"""Row-level matching between systems, for records that an equi-join alone cannot reconcile."""
