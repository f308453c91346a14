"""Column lists, label vocabularies and key sets shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 51 raw transaction columns kept from each archive member, in their fixed order.
STANDARD_COLUMNS = [
    "contract_transaction_unique_key",
    "contract_award_unique_key",
    "award_id_piid",
    "modification_number",
    "federal_action_obligation",
    "total_dollars_obligated",
    "total_outlayed_amount_for_overall_award",
    "current_total_value_of_award",
    "potential_total_value_of_award",
    "action_date",
    "action_date_fiscal_year",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
    "awarding_agency_code",
    "awarding_agency_name",
    "awarding_sub_agency_code",
    "awarding_sub_agency_name",
    "awarding_office_code",
    "awarding_office_name",
    "funding_agency_code",
    "funding_agency_name",
    "funding_sub_agency_code",
    "funding_sub_agency_name",
    "recipient_uei",
    "recipient_duns",
    "recipient_name",
    "recipient_name_raw",
    "recipient_parent_uei",
    "recipient_parent_duns",
    "recipient_parent_name",
    "recipient_country_code",
    "recipient_country_name",
    "recipient_address_line_1",
    "recipient_city_name",
    "recipient_county_name",
    "recipient_state_code",
    "recipient_state_name",
    "recipient_zip_4_code",
    "prime_award_transaction_recipient_cd_original",
    "prime_award_transaction_recipient_cd_current",
    "award_or_idv_flag",
    "award_type_code",
    "award_type",
    "product_or_service_code",
    "product_or_service_code_description",
    "naics_code",
    "naics_description",
    "transaction_description",
    "prime_award_base_transaction_description",
    "action_type_code",
    "action_type",
]

CLEAN_COLUMNS = ["clean_uei", "clean_name", "clean_address", "clean_city", "clean_state", "clean_zip"]

MASTER_COLUMNS = STANDARD_COLUMNS + ["archive_name"] + CLEAN_COLUMNS

# Raw text tokens that the archive reader treats as missing values.
NULL_TOKENS = ["N/A", "NA", "null", "None", ""]

# Country spellings that mark a recipient as located in the United States.
US_COUNTRY_VALUES = ["USA", "US", "UNITED STATES", "UNITED STATES OF AMERICA"]

ADDRESS_KEYS = ["address", "city", "state", "zip"]
MASTER_ADDRESS_KEYS = ["clean_address", "clean_city", "clean_state", "clean_zip"]

LOCATION_KEYS = ["uei", "name", "address", "city", "state", "zip", "cd", "county"]
# Master column feeding each location key, in LOCATION_KEYS order.
MASTER_LOCATION_COLUMNS = [
    "clean_uei",
    "clean_name",
    "clean_address",
    "clean_city",
    "clean_state",
    "clean_zip",
    "prime_award_transaction_recipient_cd_current",
    "recipient_county_name",
]

DIRECT_MATCH = "Match"

# Fallback tiers in priority order: (rank, label, location keys). Rank 0 is a direct match;
# ranks 9 and 10 come from the ZIP and county gazetteers instead of donor locations.
DONOR_TIERS = [
    (1, "UEI + Address", ["uei", "address", "city", "state"]),
    (2, "UEI + Zip", ["uei", "zip"]),
    (3, "UEI + City", ["uei", "city", "state"]),
    (4, "UEI + CD", ["uei", "cd"]),
    (5, "UEI + State", ["uei", "state"]),
    (6, "CD + Zip", ["cd", "zip"]),
    (7, "CD + City", ["cd", "city"]),
    (8, "Zip Only", ["zip"]),
    (11, "CD Only", ["cd"]),
]
ZCTA_TIER = (9, "ZCTA Centroid")
COUNTY_TIER = (10, "County Centroid")

MATCH_LABELS = [DIRECT_MATCH] + [label for _, label, _ in sorted(DONOR_TIERS[:8])] + [
    ZCTA_TIER[1],
    COUNTY_TIER[1],
    DONOR_TIERS[8][1],
]


MONEY = T.DecimalType(20, 2)
MONEY_TOTAL = T.DecimalType(38, 2)
