-- The relative growth report for the rows of `pairs`.
SELECT 'NATIONAL' AS nation, month_start AS from_period, last_day(month_start) AS to_period, 1 AS compute_period,
       dealer, region AS dealer_region, strftime(month_start, '%Y %B') AS month_of_sale,
       if(prior_sales <> 0, CAST(sales - prior_sales AS DOUBLE) / CAST(prior_sales AS DOUBLE) + 0, 0) AS dealer_yoy,
       if(region IS NULL OR month_start IS NULL, NULL,
          if(all_prior <> 0, CAST(all_sales - all_prior AS DOUBLE) / CAST(all_prior AS DOUBLE) + 0, 0)) AS region_yoy,
       if(region_yoy <> 0, dealer_yoy / region_yoy + 0, 0) AS rsd
FROM (
    SELECT *, sum(sales) OVER neighbours AS all_sales, sum(prior_sales) OVER neighbours AS all_prior
    FROM pairs
    WINDOW neighbours AS (PARTITION BY region, month_start)
)
