WITH published(report, month_start, dealer, amount, label, rsd) AS (
    SELECT 'part_sales_report', from_period, dealer, CAST(total_sales AS DECIMAL(38, 17)), NULL, NULL FROM ${part_sales_report}
    UNION ALL SELECT 'part_units_report', from_period, dealer, total_units_sold, NULL, NULL FROM ${part_units_report}
    UNION ALL SELECT 'dealer_sales_report', from_period, dealer, CAST(total_sales AS DECIMAL(38, 17)), NULL, NULL FROM ${dealer_sales_report}
    UNION ALL SELECT 'dealer_units_report', from_period, dealer, total_units_sold, NULL, NULL FROM ${dealer_units_report}
    UNION ALL SELECT 'parts_tier_report', from_period, dealer, NULL, tier_level, NULL FROM ${parts_tier_report}
    UNION ALL SELECT 'parts_incentive_report', from_period, dealer, parts_incentive, NULL, NULL FROM ${parts_incentive_report}
    UNION ALL SELECT 'top_dealer_bonus_report', from_period, dealer_number, additional_incentive, NULL, NULL FROM ${top_dealer_bonus_report}
    UNION ALL SELECT 'tire_incentive_report', from_period, dealer, tires_incentive, NULL, NULL FROM ${tire_incentive_report}
    UNION ALL SELECT 'top_tire_bonus_report', from_period, dealer, additional_top_10_incentive, NULL, NULL FROM ${top_tire_bonus_report}
    UNION ALL SELECT 'eligibility_report', from_period, dealer, NULL, eligibility, NULL FROM ${eligibility_report}
    UNION ALL SELECT 'total_incentive_report', from_period, dealer_number, total_incentive, NULL, NULL FROM ${total_incentive_report}
    UNION ALL SELECT 'incentive_totals_report', from_period, dealer_number,
        sum(total_incentive_for_dealers) OVER (PARTITION BY from_period), NULL, NULL FROM ${incentive_totals_report}
    UNION ALL SELECT 'relative_growth_report', from_period, dealer, NULL, NULL, rsd FROM ${relative_growth_report}
)
SELECT report, month_start, dealer, count(*) AS row_count, sum(amount) AS amount, max(label) AS label, max(rsd) AS rsd
FROM published
WHERE month_start = DATE '2024-12-01'
GROUP BY ALL
