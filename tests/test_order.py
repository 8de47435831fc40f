"""Jobs that list their rows in an order return them in it."""

import importlib

import pytest

# Columns of each order, the most significant first; a minus sign means greatest first.
ORDERS = {
    "epidemic.daily_series": ["location", "date"],
    "epidemic.case_fatality": ["location", "date"],
    "epidemic.infection_rate": ["location", "date"],
    "epidemic.peak_infection": ["-percent_population_infected"],
    "epidemic.peak_deaths_by_location": ["-total_death_count"],
    "epidemic.peak_deaths_by_continent": ["-total_death_count"],
    "epidemic.weekly_trend": ["year", "week_number"],
    "epidemic.daily_mortality": ["date"],
    "epidemic.vaccination_coverage": ["date"],
    "epidemic.rolling_vaccinations": ["location", "date"],
    "epidemic.global_cumulative_vaccinations": ["date"],
    "bookings.cancel_by_quarter": ["year", "quarter"],
    "bookings.guest_countries": ["-number_of_guests"],
    "bookings.peak_rate_by_country": ["-highest_adr"],
    "bookings.cancel_by_agent": ["-cancellation_rate"],
    "bookings.sales_by_agent": ["-average_sales"],
    "bookings.agent_ranking": ["-adjusted_rate"],
    "bookings.top_agent_countries": ["agent", "-number_of_bookings"],
    "bookings.revenue_by_segment": ["-total_revenue"],
    "bookings.channel_share": ["-percentage_of_bookings"],
    "housing.inspect": ["parcel_id"],
    "housing.vacant_counts": ["vacant_count"],
    "staff.pay_by_age": ["age"],
    "staff.age_distribution": ["age"],
}


@pytest.mark.parametrize("job", ORDERS)
def test_rows_come_in_order(spark, mid_tables, job):
    domain, name = job.split(".")
    rows = getattr(importlib.import_module(f"tablewright.jobs.{domain}"), name)(spark, mid_tables).collect()
    keys = [[(r[c.lstrip("-")], c[0] == "-") for c in ORDERS[job]] for r in rows]
    keys = [k for k in keys if all(value is not None for value, _ in k)]
    assert len(keys) > 1
    for before, after in zip(keys, keys[1:]):
        for (a, descending), (b, _) in zip(before, after):
            if a != b:
                assert a > b if descending else a < b
                break
