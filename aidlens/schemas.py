"""Input table schemas, topic labels and health measure names."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Topic labels encoded in a `categories` value, in the order the annotators write them.
LABELS = tuple("""
    related plea_for_help volunteer_offer supply_need doctor_needed medicine_stock
    rescue_team theft_risk convoy_escort pet_stranded well_dry ration_shortage
    tent_camp blanket_need voucher_aid relative_sought evacuee_flow casualty_count
    latrine_need damage_general road_blocked roof_collapse outage_power pump_repair
    clinic_closed market_closed depot_site bridge_down hazard_general river_rising
    gale_warning blaze_spread tremor_felt frost_harm mudslide_risk witness_account
    """.split())

# Column names for the city-level health measures; `measureid` holds them in uppercase.
MEASURES = tuple("""
    airway backpain checkup eyetest flushot glucose hearing joints
    latenight nocover paptest pressure sitting soda tobacco toothcare
    """.split())

# Cases and deaths per million at day 100, and their growth over the preceding 14 days.
OUTCOMES = ("case1m", "death1m", "case14", "death14")

# Maps column names to their lowercased headers in the published health measure and gazetteer files, where they differ.
PUBLISHED_HEADERS = {
    "data_year": "year",
    "geo_source": "source",
    "time_zone": "timezone",
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGES = _build_schema(
    id=LongType(), message=StringType(), original=StringType(), genre=StringType()
)

MESSAGE_CATEGORIES = _build_schema(id=LongType(), categories=StringType())

INCOMING_MESSAGES = _build_schema(
    request_id=LongType(), received_at=TimestampNTZType(), query_text=StringType()
)

NOUN_LEMMAS = _build_schema(form=StringType(), lemma=StringType())

CASE_REPORTS = _build_schema(
    county_fips_number=LongType(),
    report_date=StringType(),
    people_positive_cases_count=LongType(),
    people_death_count=LongType(),
    country_short_name=StringType(),
    country_alpha_2_code=StringType(),
    country_alpha_3_code=StringType(),
    continent_name=StringType(),
    data_source_name=StringType(),
    published_at=TimestampNTZType(),
)

HEALTH_MEASURES = _build_schema(
    uniqueid=StringType(),
    geographiclevel=StringType(),
    cityname=StringType(),
    stateabbr=StringType(),
    measureid=StringType(),
    measure=StringType(),
    short_question_text=StringType(),
    category=StringType(),
    data_value=DoubleType(),
    populationcount=LongType(),
    datavaluetypeid=StringType(),
    data_year=IntegerType(),
    datasource=StringType(),
    data_value_unit=StringType(),
    low_confidence_limit=DoubleType(),
    high_confidence_limit=DoubleType(),
    geolocation=StringType(),
    categoryid=StringType(),
    cityfips=LongType(),
    tractfips=LongType(),
    states=IntegerType(),
    counties=IntegerType(),
)

CITIES = _build_schema(
    id=LongType(),
    city=StringType(),
    state_id=StringType(),
    county_fips=LongType(),
    county_name=StringType(),
    population=LongType(),
    density=DoubleType(),
    military=BooleanType(),
    geo_source=StringType(),
    incorporated=BooleanType(),
    time_zone=StringType(),
    ranking=IntegerType(),
    zips=StringType(),
)

INPUT_TABLES = {
    "messages": MESSAGES,
    "message_categories": MESSAGE_CATEGORIES,
    "incoming_messages": INCOMING_MESSAGES,
    "noun_lemmas": NOUN_LEMMAS,
    "case_reports": CASE_REPORTS,
    "health_measures": HEALTH_MEASURES,
    "cities": CITIES,
}
