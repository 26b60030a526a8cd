"""Registry of the reports that require only a `Star`, keyed by report name."""

from flightmart.reports import cost, fleet, ground, punctuality

STAR_REPORTS = {
    report.__name__: report
    for report in (
        cost.loss_by_state,
        cost.loss_by_geography,
        cost.compare_loss_formulas,
        cost.cancellations_by_reason,
        punctuality.on_time_performance,
        punctuality.weekday_punctuality,
        punctuality.delay_causes_by_airline,
        ground.top_turnaround_cities,
        ground.hub_bottlenecks,
        fleet.monthly_fleet_activity,
        fleet.measures_by_owner,
    )
}
