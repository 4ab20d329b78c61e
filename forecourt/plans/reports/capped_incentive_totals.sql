WITH paid AS (
    FROM ${total_incentive_report}
    ORDER BY dealer_region, month_of_eligibility, dealer_number, total_incentive
    LIMIT 1500
)
SELECT nation, dealer_number, month_of_eligibility, dealer_region, dealer_name,
       from_period, to_period, compute_period,
       paid.total_incentive AS total_incentive_for_dealers,
       (SELECT sum(neighbour.total_incentive) FROM paid AS neighbour
        WHERE neighbour.dealer_region IS NOT DISTINCT FROM paid.dealer_region) AS total_incentive_region_wise,
       (SELECT sum(anyone.total_incentive) FROM paid AS anyone) AS total_incentive_for_nation
FROM paid
