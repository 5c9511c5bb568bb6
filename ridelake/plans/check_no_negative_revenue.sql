-- needs: int_trips_enriched
-- Enriched trips with negative net revenue.
SELECT * FROM int_trips_enriched WHERE net_revenue < 0
