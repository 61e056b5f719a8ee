"""Reports on ride demand by time, location and external factors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.operators import calendar, demand, effects, events, peaks, weather
from ridegauge.plans.forecasts import forecast_features
from ridegauge.sources.extracts import load_table, load_tables


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour and zone."""
    return demand.hourly_requests(load_table(spark, data_dir, "trips"), "zone_id")


def hourly_demand_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly requests, outcomes, surge and fare per city and zone."""
    return demand.hourly_demand_zone(load_table(spark, data_dir, "trips"))


def hourly_demand_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly requests, outcomes and mean trip metrics per pickup cell.

    Does not write a snapshot.
    """
    return demand.hourly_demand_cell(load_table(spark, data_dir, "trips"))


def demand_by_unit(
    spark: SparkSession,
    data_dir: str,
    unit: str = "h3_pickup",
    width: timedelta = times.HOUR,
) -> DataFrame:
    """Aggregate demand by time bucket, spatial unit and city (hour and pickup cell by default)."""
    return demand.demand_by_unit(load_table(spark, data_dir, "trips"), unit, width)


def city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily requests, completions, cancellation rate and revenue per city."""
    return demand.city_kpis(load_table(spark, data_dir, "trips"))


def top_demand_zones(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank each city's zones by requests in the 30 days before ``as_of`` (default: now)."""
    since = demand.trailing_window_start(as_of, settings.TOP_DEMAND_WINDOW)
    recent_demand = demand.hourly_demand_cell(
        load_table(spark, data_dir, "trips", since)
    )
    return demand.top_demand_zones(
        recent_demand, load_table(spark, data_dir, "zones"), since
    )


def top_pickup_zones(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, top: int = 5
) -> DataFrame:
    """Return the ``top`` zones by completed pickups in the week before ``as_of`` (default: now)."""
    since = demand.trailing_window_start(as_of, settings.TOP_PICKUP_WINDOW)
    recent_trips = load_table(spark, data_dir, "trips", since)
    return demand.top_pickup_zones(
        recent_trips, load_table(spark, data_dir, "zones"), since, top
    )


def peak_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per weekday, hour of day and city."""
    return peaks.peak_hour_totals(load_table(spark, data_dir, "trips"))


def peak_hours_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of each weekday by demand within each city."""
    return peaks.peak_hours_ranked(load_table(spark, data_dir, "trips"))


def zone_peak_hours(
    spark: SparkSession, data_dir: str, country: str = settings.HOLIDAY_COUNTRY
) -> DataFrame:
    """Return each zone's peak hour of day on weekdays, weekends and holidays."""
    return peaks.zone_peak_hours(
        *load_tables(spark, data_dir, "trips", "holidays"), country
    )


def holiday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand and surge per city, labelled as holiday or regular day."""
    return peaks.holiday_demand(load_table(spark, data_dir, "trips"))


def holiday_flag(
    spark: SparkSession, data_dir: str, country: str = settings.HOLIDAY_COUNTRY
) -> DataFrame:
    """Return daily demand and surge per city, with a holiday flag.

    The flag comes from the holiday calendar instead of fixed dates.
    """
    trips, holidays = load_tables(spark, data_dir, "trips", "holidays")
    return calendar.with_holiday_flag(
        peaks.daily_demand(trips), holidays, "request_date", country
    )


def weekend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's Saturday and Sunday demand with its weekday mean."""
    return peaks.weekend_uplift(load_table(spark, data_dir, "trips"))


def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each weather reading to its city's demand and surge for that hour."""
    readings, trips = load_tables(spark, data_dir, "weather", "trips")
    return weather.weather_demand(readings, demand.hourly_demand_city(trips))


def weather_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 weather readings with the highest hourly demand z-scores."""
    return weather.demand_anomalies(weather_demand(spark, data_dir))


def rain_impact(
    spark: SparkSession, data_dir: str, heavy_mm: float = settings.HEAVY_RAIN_MM
) -> DataFrame:
    """Compare each city's hourly demand in heavy precipitation with its other hours."""
    readings, trips = load_tables(spark, data_dir, "weather", "trips")
    return weather.rain_impact(readings, demand.hourly_demand_city(trips), heavy_mm)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per hour and zone, with a flag for active local events."""
    local_events = load_table(spark, data_dir, "local_events")
    return events.with_event_flag(
        hourly_requests(spark, data_dir), local_events, "hour"
    )


def event_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare zone demand during each local event with the same period a week earlier."""
    return events.event_demand_uplift(
        *load_tables(spark, data_dir, "local_events", "trips")
    )


def demand_factor_effects(
    spark: SparkSession,
    data_dir: str,
    heavy_mm: float = settings.HEAVY_RAIN_MM,
    country: str = settings.HOLIDAY_COUNTRY,
) -> DataFrame:
    """Jointly estimate each city's demand multipliers for rain, local events and holidays."""
    features = forecast_features(spark, data_dir, country=country)
    return effects.demand_factor_effects(
        features, load_table(spark, data_dir, "zones"), heavy_mm
    )
