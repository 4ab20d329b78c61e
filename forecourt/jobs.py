"""Registry of all jobs, keyed by name."""

from forecourt.plans.analysis.dealers import (
    growth_price_volume_split,
    rolling_dealer_sales,
    top_parts_by_dealer,
)
from forecourt.plans.analysis.products import (
    part_abc_classes,
    part_relative_growth,
    superseded_part_sales,
)
from forecourt.plans.analysis.progress import (
    daily_objective_pace,
    eligibility_streaks,
    next_tier_gaps,
    tier_transitions,
)
from forecourt.plans.analysis.regions import region_sales_as_of, sales_cube
from forecourt.plans.audits.catalog_gaps import (
    catalog_fanout_audit,
    unclassified_part_sales,
)
from forecourt.plans.audits.conduct import (
    month_end_loading_audit,
    sales_after_termination,
)
from forecourt.plans.audits.double_counting import (
    resent_upload_audit,
    twin_dealer_month_audit,
)
from forecourt.plans.audits.keys import input_key_audit, unknown_dealer_sales
from forecourt.plans.audits.lines import match_returns_to_sales, unit_price_outliers
from forecourt.plans.base.catalog import consolidate_catalog
from forecourt.plans.base.sales import dealer_month_split
from forecourt.plans.estimates.samples import audit_sample
from forecourt.plans.estimates.sketches import (
    approx_distinct_parts,
    approx_frequent_parts,
    approx_line_value_quantiles,
)
from forecourt.plans.loading.extract import load_sales_extract
from forecourt.plans.loading.history import dealer_region_history
from forecourt.plans.loading.merges import (
    merge_entity_changes,
    merge_objective_revisions,
)
from forecourt.plans.loading.monthly_feeds import load_objectives, load_penetration
from forecourt.plans.models.accrual import estimate_unreported_sales
from forecourt.plans.models.anomalies import unusual_dealer_months
from forecourt.plans.models.attainment import predict_objective_attainment
from forecourt.plans.models.budget import commission_budget_risk
from forecourt.plans.models.categories import classify_uncategorized_parts
from forecourt.plans.models.effect import incentive_sales_effect
from forecourt.plans.models.expectations import (
    expected_dealer_sales,
    forecast_dealer_sales,
)
from forecourt.plans.models.peers import recommend_parts, similar_dealers
from forecourt.plans.models.segments import segment_dealers
from forecourt.plans.models.stock import plan_part_stock
from forecourt.plans.models.termination import termination_risk
from forecourt.plans.payouts.allocation import allocate_incentive_to_parts
from forecourt.plans.payouts.planning import (
    budget_capped_payout,
    program_cost_scenarios,
)
from forecourt.plans.payouts.settlement import settle_dealer_accounts
from forecourt.plans.payouts.statements import corrected_payout, payout_statements
from forecourt.plans.payouts.summaries import (
    bonus_winner_differences,
    payout_funnel,
    payout_rollup,
)
from forecourt.plans.payouts.true_ups import (
    late_sales_true_up,
    objective_revision_true_up,
    register_change_true_up,
    resent_upload_true_up,
)
from forecourt.plans.reports.attainment import (
    parts_incentive_report,
    parts_tier_report,
    tire_incentive_report,
)
from forecourt.plans.reports.eligibility import eligibility_report
from forecourt.plans.reports.growth import (
    relative_growth_all_months,
    relative_growth_report,
)
from forecourt.plans.reports.incentives import (
    capped_incentive_totals,
    incentive_totals_report,
    total_incentive_report,
)
from forecourt.plans.reports.period_reports import publish_period_reports
from forecourt.plans.reports.publishing import publish_all_reports
from forecourt.plans.reports.rankings import (
    top_dealer_bonus_report,
    top_tire_bonus_report,
)
from forecourt.plans.reports.scorecard import dealer_scorecard
from forecourt.plans.reports.totals import (
    dealer_sales_report,
    dealer_units_report,
    part_sales_report,
    part_units_report,
)
from forecourt.plans.upkeep.bucketing import bucket_sales_by_part
from forecourt.plans.upkeep.clustering import cluster_sales_ledger
from forecourt.plans.upkeep.ledger import append_ledger_uploads
from forecourt.plans.upkeep.month_end import month_end_run
from forecourt.plans.upkeep.month_statistics import refresh_month_statistics
from forecourt.plans.upkeep.part_totals import refresh_part_totals
from forecourt.plans.upkeep.statistics import refresh_table_statistics
from forecourt.plans.upkeep.withdrawals import withdraw_resent_uploads
from forecourt.streaming.alerts import stream_objective_alerts
from forecourt.streaming.incentives import (
    stream_payout_accrual,
    stream_tire_leaderboard,
)
from forecourt.streaming.intake import stream_load_sales_extract, stream_month_close
from forecourt.streaming.spells import stream_upload_sessions
from forecourt.streaming.totals import stream_dealer_totals, stream_region_sliding_sales

JOBS = {
    job.__name__: job
    for job in (
        parts_tier_report,
        parts_incentive_report,
        tire_incentive_report,
        eligibility_report,
        relative_growth_report,
        relative_growth_all_months,
        total_incentive_report,
        incentive_totals_report,
        capped_incentive_totals,
        publish_all_reports,
        publish_period_reports,
        dealer_scorecard,
        top_dealer_bonus_report,
        top_tire_bonus_report,
        part_sales_report,
        part_units_report,
        dealer_sales_report,
        dealer_units_report,
        consolidate_catalog,
        dealer_month_split,
        allocate_incentive_to_parts,
        program_cost_scenarios,
        budget_capped_payout,
        payout_statements,
        corrected_payout,
        settle_dealer_accounts,
        payout_rollup,
        payout_funnel,
        bonus_winner_differences,
        late_sales_true_up,
        resent_upload_true_up,
        objective_revision_true_up,
        register_change_true_up,
        load_sales_extract,
        dealer_region_history,
        merge_entity_changes,
        merge_objective_revisions,
        load_objectives,
        load_penetration,
        cluster_sales_ledger,
        month_end_run,
        bucket_sales_by_part,
        append_ledger_uploads,
        withdraw_resent_uploads,
        refresh_part_totals,
        refresh_table_statistics,
        refresh_month_statistics,
        catalog_fanout_audit,
        unclassified_part_sales,
        sales_after_termination,
        month_end_loading_audit,
        resent_upload_audit,
        twin_dealer_month_audit,
        unknown_dealer_sales,
        input_key_audit,
        unit_price_outliers,
        match_returns_to_sales,
        rolling_dealer_sales,
        top_parts_by_dealer,
        growth_price_volume_split,
        part_abc_classes,
        part_relative_growth,
        superseded_part_sales,
        daily_objective_pace,
        next_tier_gaps,
        tier_transitions,
        eligibility_streaks,
        sales_cube,
        region_sales_as_of,
        audit_sample,
        approx_distinct_parts,
        approx_line_value_quantiles,
        approx_frequent_parts,
        unusual_dealer_months,
        predict_objective_attainment,
        classify_uncategorized_parts,
        incentive_sales_effect,
        expected_dealer_sales,
        forecast_dealer_sales,
        estimate_unreported_sales,
        plan_part_stock,
        similar_dealers,
        recommend_parts,
        segment_dealers,
        termination_risk,
        commission_budget_risk,
        stream_objective_alerts,
        stream_payout_accrual,
        stream_tire_leaderboard,
        stream_load_sales_extract,
        stream_month_close,
        stream_upload_sessions,
        stream_dealer_totals,
        stream_region_sliding_sales,
    )
}
