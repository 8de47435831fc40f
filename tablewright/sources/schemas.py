"""Declared schemas of the raw tables, used when a table is read as a feed."""

EPI_DEATHS = (
    "iso_code string, continent string, location string, date date, population double, "
    "total_cases double, new_cases double, total_deaths string, new_deaths double, "
    "loaded_at timestamp"
)

EPI_VACCINATIONS = (
    "iso_code string, continent string, location string, date date, new_vaccinations string, "
    "total_vaccinations double, loaded_at timestamp"
)

BOOKINGS = (
    "booking_id bigint, hotel string, is_canceled int, lead_time int, arrival_date_year string, "
    "arrival_date_month string, arrival_date_week_number int, arrival_date_day_of_month int, "
    "stays_in_weekend_nights int, stays_in_week_nights int, adults string, children string, "
    "babies string, meal string, country string, market_segment string, "
    "distribution_channel string, is_repeated_guest int, reserved_room_type string, "
    "assigned_room_type string, booking_changes int, deposit_type string, agent bigint, "
    "company bigint, days_in_waiting_list int, customer_type string, adr double, "
    "required_car_parking_spaces int, total_of_special_requests int, reservation_status string, "
    "reservation_status_date string, updated_at timestamp"
)

HOUSING = (
    "unique_id bigint, parcel_id string, land_use string, property_address string, sale_date date, "
    "sale_price bigint, legal_reference string, sold_as_vacant string, owner_name string, "
    "owner_address string, acreage double, tax_district string, land_value bigint, "
    "building_value bigint, total_value bigint, year_built int, bedrooms int, full_bath int, "
    "half_bath int"
)

PEOPLE = "employee_id bigint, first_name string, last_name string, age int, gender string"

PAY = "employee_id bigint, job_title string, salary int"

DECLARED = {
    "epi_deaths": EPI_DEATHS,
    "epi_vaccinations": EPI_VACCINATIONS,
    "bookings": BOOKINGS,
    "housing": HOUSING,
    "employees": PEOPLE,
    "salaries": PAY,
}
