SELECT dealer AS dealer_number, dealer_name, dealer_region, strftime(month_start, '%Y %B') AS month_of_eligibility,
       month_start, CAST(sales AS DECIMAL(28, 2)) AS non_tire_sales, CAST(tires AS BIGINT) AS tire_units,
       ${tier_of_sales} AS tier_level,
       CAST(sales_place AS INTEGER) AS sales_rank, CAST(tire_place AS INTEGER) AS tires_rank,
       commission AS parts_incentive, tire_step AS tires_incentive,
       flat_bonus AS top_dealer_bonus, tire_bonus AS top_tire_bonus, payout AS total_incentive
FROM ${itemised_payout}
