"""Reconcile payments across a general ledger, a gateway, a processor and posted settlements."""
