SELECT orders_in, orders_after_join, pct_reconciled FROM reconciliation_stats
