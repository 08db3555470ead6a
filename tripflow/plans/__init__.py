"""Jobs that change tables: guarded loads, backfills, repairs, refreshes."""
