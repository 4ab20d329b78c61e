WITH published AS (
    SELECT dealer, from_period, total_sales FROM ${dealer_sales_report}
    UNION ALL BY NAME SELECT dealer, from_period, total_units_sold FROM ${dealer_units_report}
    UNION ALL BY NAME SELECT dealer, from_period, tier_level FROM ${parts_tier_report}
    UNION ALL BY NAME SELECT dealer, from_period, parts_incentive FROM ${parts_incentive_report}
    UNION ALL BY NAME SELECT dealer, from_period, tires_incentive FROM ${tire_incentive_report}
    UNION ALL BY NAME SELECT trim(dealer, ' ') AS dealer, from_period, eligibility FROM ${eligibility_report}
    UNION ALL BY NAME SELECT dealer_number AS dealer, from_period, total_incentive FROM ${total_incentive_report}
), months AS (
    SELECT dealer, from_period AS month_start, CAST(sum(total_sales) AS DECIMAL(28, 2)) AS total_sales,
        CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold, max(tier_level) AS tier_level,
        sum(parts_incentive) AS parts_incentive, CAST(sum(tires_incentive) AS BIGINT) AS tires_incentive,
        if(bool_or(eligibility = 'ELIGIBLE'), 'ELIGIBLE', max(eligibility)) AS eligibility,
        sum(total_incentive) AS total_incentive
    FROM published
    WHERE dealer IS NOT NULL AND from_period IS NOT NULL
    GROUP BY dealer, from_period
)
SELECT own.dealer, own.month_start, own.total_sales, earlier.total_sales AS prior_year_sales,
    own.* EXCLUDE (dealer, month_start, total_sales)
FROM months AS own
LEFT JOIN months AS earlier ON earlier.dealer = own.dealer AND earlier.month_start = own.month_start - INTERVAL 1 YEAR
