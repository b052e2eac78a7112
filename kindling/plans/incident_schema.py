"""Declared schema of the fire-incident warehouse.

Types are declared, never inferred from values.  The raw table keeps the
export's cleaned column names; the base model gives them readable names; the
staging model narrows to what the star needs.
"""

from __future__ import annotations

# Business key of the raw table.
RAW_KEY = ("incidentnumber", "exposurenumber")

# Columns of the daily export, in header order, as cleaned column names.
FEED_COLUMNS = (
    "incidentnumber", "exposurenumber", "id", "address", "incidentdate", "callnumber",
    "alarmdttm", "arrivaldttm", "closedttm", "city", "zipcode", "battalion", "stationarea",
    "box", "suppressionunits", "suppressionpersonnel", "emsunits", "emspersonnel",
    "otherunits", "otherpersonnel", "firstunitonscene", "estimatedpropertyloss",
    "estimatedcontentsloss", "firefatalities", "fireinjuries", "civilianfatalities",
    "civilianinjuries", "numberofalarms", "primarysituation", "mutualaid",
    "actiontakenprimary", "actiontakensecondary", "actiontakenother",
    "detectoralertedoccupants", "propertyuse", "areaoffireorigin", "ignitioncause",
    "ignitionfactorprimary", "ignitionfactorsecondary", "heatsource", "itemfirstignited",
    "humanfactorsassociatedwithignition", "structuretype", "structurestatus",
    "flooroffireorigin", "firespread", "noflamespread", "numberoffloorswithminimumdamage",
    "numberoffloorswithsignificantdamage", "numberoffloorswithheavydamage",
    "numberoffloorswithextremedamage", "detectorspresent", "detectortype",
    "detectoroperation", "detectoreffectiveness", "detectorfailurereason",
    "automaticextinguishingsystempresent", "automaticextinguishingsytemtype",
    "automaticextinguishingsytemperfomance", "automaticextinguishingsytemfailurereason",
    "numberofsprinklerheadsoperating", "supervisordistrict", "neighborhood_district",
    "point", "data_as_of", "data_loaded_at",
)

# Declared types of the columns that are cleansed at load time: stripped, null
# tokens removed, then parsed by type.  Integer counters and keys:
_INT_COLUMNS = (
    "exposurenumber", "callnumber", "suppressionunits", "suppressionpersonnel", "emsunits",
    "emspersonnel", "otherunits", "otherpersonnel", "firefatalities", "fireinjuries",
    "civilianfatalities", "civilianinjuries", "numberofalarms",
    "numberoffloorswithminimumdamage", "numberoffloorswithsignificantdamage",
    "numberoffloorswithheavydamage", "numberoffloorswithextremedamage",
    "numberofsprinklerheadsoperating",
)
# Money amounts and the flame-spread figure:
_DECIMAL_COLUMNS = ("estimatedpropertyloss", "estimatedcontentsloss", "noflamespread")
# Dates and 12-hour timestamps:
_DATE_COLUMNS = ("incidentdate",)
_TIMESTAMP_COLUMNS = ("alarmdttm", "arrivaldttm", "closedttm", "data_as_of")
# Columns loaded as source text, untouched by cleansing (the three keep the
# export's own misspelling; data_loaded_at is parsed only in the base model).
PASS_THROUGH_COLUMNS = (
    "automaticextinguishingsytemtype", "automaticextinguishingsytemperfomance",
    "automaticextinguishingsytemfailurereason", "data_loaded_at",
)

DECIMAL_TYPE = "decimal(38,9)"


def _declared_types() -> dict[str, str]:
    types = {}
    for name in FEED_COLUMNS:
        if name in PASS_THROUGH_COLUMNS:
            continue
        if name in _INT_COLUMNS:
            types[name] = "int"
        elif name in _DECIMAL_COLUMNS:
            types[name] = DECIMAL_TYPE
        elif name in _DATE_COLUMNS:
            types[name] = "date"
        elif name in _TIMESTAMP_COLUMNS:
            types[name] = "timestamp_ntz"
        else:
            types[name] = "string"
    return types


# Column -> Spark type for every cleansed column; anything else is plain text.
CLEANSED_TYPES: dict[str, str] = _declared_types()

# The load stamp appended to the raw table by the loader.
LOAD_STAMP = "data_loaded_at_dttm"
# Source-side change time used as the ingest watermark column.
WATERMARK_COLUMN = "data_as_of"


def raw_type(name: str) -> str:
    """Declared Spark type of a raw column ('string' when undeclared)."""
    if name == LOAD_STAMP:
        return "timestamp_ntz"
    return CLEANSED_TYPES.get(name, "string")


RAW_COLUMNS = FEED_COLUMNS + (LOAD_STAMP,)

# Base model: raw column -> readable name, in base order.  Every base column has
# its raw column's type, except data_loaded_at_dttm, parsed from the export's
# data_loaded_at text.
BASE_NAMES = (
    ("incidentnumber", "incident_number"), ("exposurenumber", "exposure_number"),
    ("id", "original_id"), ("address", "address"), ("incidentdate", "incident_date"),
    ("callnumber", "call_number"), ("alarmdttm", "alarm_dttm"), ("arrivaldttm", "arrival_dttm"),
    ("closedttm", "close_dttm"), ("city", "city_name"), ("zipcode", "zipcode"),
    ("battalion", "battalion_name"), ("stationarea", "station_area"), ("box", "box_area"),
    ("suppressionunits", "suppression_units"), ("suppressionpersonnel", "suppression_personnel"),
    ("emsunits", "ems_units"), ("emspersonnel", "ems_personnel"), ("otherunits", "other_units"),
    ("otherpersonnel", "other_personnel"), ("firstunitonscene", "first_unit_arrived"),
    ("estimatedpropertyloss", "est_property_loss"), ("estimatedcontentsloss", "est_contents_loss"),
    ("firefatalities", "fire_fatalities"), ("fireinjuries", "fire_injuries"),
    ("civilianfatalities", "civilian_fatalities"), ("civilianinjuries", "civilian_injuries"),
    ("numberofalarms", "number_of_alarms"), ("primarysituation", "primary_situation"),
    ("mutualaid", "mutual_aid_response"), ("actiontakenprimary", "action_taken_primary"),
    ("actiontakensecondary", "action_taken_secondary"), ("actiontakenother", "action_taken_other"),
    ("detectoralertedoccupants", "detector_alerted_occupants"), ("propertyuse", "property_use"),
    ("areaoffireorigin", "area_of_fire_origin"), ("ignitioncause", "ignition_cause"),
    ("ignitionfactorprimary", "ignition_factor_primary"),
    ("ignitionfactorsecondary", "ignition_factor_secondary"), ("heatsource", "heat_source"),
    ("itemfirstignited", "item_first_ignited"),
    ("humanfactorsassociatedwithignition", "human_factors_associated_with_ignition"),
    ("structuretype", "structure_type"), ("structurestatus", "structure_status"),
    ("flooroffireorigin", "floor_of_fire_origin"), ("firespread", "fire_spread"),
    ("noflamespread", "no_flame_spread"),
    ("numberoffloorswithminimumdamage", "number_of_floors_with_minimum_damage"),
    ("numberoffloorswithsignificantdamage", "number_of_floors_with_significant_damage"),
    ("numberoffloorswithheavydamage", "number_of_floors_with_heavy_damage"),
    ("numberoffloorswithextremedamage", "number_of_floors_with_extreme_damage"),
    ("detectorspresent", "detectors_present"), ("detectortype", "detector_type"),
    ("detectoroperation", "detector_operation"), ("detectoreffectiveness", "detector_effectiveness"),
    ("detectorfailurereason", "detector_failure_reason"),
    ("automaticextinguishingsystempresent", "automatic_extinguishing_system_present"),
    ("automaticextinguishingsytemtype", "automatic_extinguishing_sytem_type"),
    ("automaticextinguishingsytemperfomance", "automatic_extinguishing_sytem_performance"),
    ("automaticextinguishingsytemfailurereason", "automatic_extinguishing_sytem_failure_reason"),
    ("numberofsprinklerheadsoperating", "number_of_sprinkler_heads_operating"),
    ("supervisordistrict", "supervisor_district"), ("neighborhood_district", "neighborhood_district"),
    ("point", "geo_point"), ("data_as_of", "data_as_of_dttm"), ("data_loaded_at", "data_loaded_at_dttm"),
)

# Staging model: staging name <- base name, in staging order.
STAGING_NAMES = (
    ("incident_number", "incident_number"), ("exposure_number", "exposure_number"),
    ("incident_id", "original_id"), ("incident_date", "incident_date"),
    ("alarm_dttm", "alarm_dttm"), ("arrival_dttm", "arrival_dttm"), ("close_dttm", "close_dttm"),
    ("city_name", "city_name"), ("zipcode", "zipcode"), ("battalion_name", "battalion_name"),
    ("station_area", "station_area"), ("district_name", "supervisor_district"),
    ("neighborhood_district_name", "neighborhood_district"), ("geo_point", "geo_point"),
    ("data_as_of_dttm", "data_as_of_dttm"), ("data_loaded_at_dttm", "data_loaded_at_dttm"),
    ("suppression_units", "suppression_units"), ("ems_units", "ems_units"),
    ("number_of_alarms", "number_of_alarms"), ("primary_situation", "primary_situation"),
    ("property_use", "property_use"),
)

FACT_KEY = ("incident_number", "exposure_number")

# Fact columns in order; the three foreign keys come from the dimensions.
FACT_COLUMNS = (
    "incident_number", "exposure_number", "incident_time_key", "district_key", "battalion_key",
    "number_of_alarms", "primary_situation", "property_use", "suppression_units", "ems_units",
    "station_area", "zipcode", "city_name", "geo_point", "incident_date", "alarm_dttm",
    "arrival_dttm", "close_dttm", "data_as_of_dttm", "data_loaded_at_dttm",
)

DIM_TIME_COLUMNS = (
    "time_key", "date_day", "year", "month", "day", "day_of_week", "day_of_year",
    "week_of_year", "quarter", "is_weekday", "day_name",
)
