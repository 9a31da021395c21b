"""Sheet layouts: which row of which sheet holds which entity and measure.

Row labels inside the sheets are not reliable, so positions are fixed here.  Rows are 1-based.
Survey sheets carry quarter labels in row 2 from column 2; regional output sheets carry years
in the header row of each section.
"""

from __future__ import annotations

# The nine official province names, in publication order.
PROVINCES = [
    "Western Cape",
    "Eastern Cape",
    "Northern Cape",
    "Free State",
    "KwaZulu-Natal",
    "North West",
    "Gauteng",
    "Mpumalanga",
    "Limpopo",
]

# Aliases seen in sheets and boundary documents, mapped to the official name.
PROVINCE_ALIASES = {"KwaZulu Natal": "KwaZulu-Natal"}

# Header row and column range of quarter labels in survey sheets.
QUARTER_HEADER_ROW = 2
FIRST_QUARTER_COL = 2
LAST_QUARTER_COL = 74

# 'Table 2.3': first row of each province block; the national block starts at row 5.
LABOUR_SHEET = "Table 2.3"
NATIONAL_BLOCK_ROW = 5
LABOUR_BLOCK_ROWS = {
    "Western Cape": 21,
    "Eastern Cape": 69,
    "Northern Cape": 133,
    "Free State": 149,
    "KwaZulu-Natal": 205,
    "North West": 253,
    "Gauteng": 269,
    "Mpumalanga": 349,
    "Limpopo": 365,
}

# Offsets of the measures below the first row of a province block.
LABOUR_METRIC_OFFSETS = {
    "working_age_population": 1,
    "labour_force": 2,
    "employed": 3,
    "unemployed": 4,
    "outside_labour_force": 5,
    "participation_rate": 7,
    "absorption_rate": 8,
    "inactivity_rate": 9,
    "unemployment_rate": 11,
}

# 'Table2.2': first row of each age block; '15-64' is the total over the others.
AGE_SHEET = "Table2.2"
AGE_BLOCK_ROWS = {"15-64": 5, "15-24": 21, "25-34": 37, "35-44": 53, "45-54": 69, "55-64": 85}

# Offsets of the measures below the first row of an age block.
AGE_METRIC_OFFSETS = {
    "population": 1,
    "labour_force": 2,
    "employed": 3,
    "unemployed": 4,
    "outside_labour_force": 5,
    "participation_rate": 7,
    "absorption_rate": 8,
    "inactivity_rate": 9,
    "unemployment_rate": 11,
}

# The two age bands merged into the national youth (15-34) series.
YOUTH_BANDS = ["15-24", "25-34"]
YOUTH_METRICS = ["population", "labour_force", "employed", "unemployed"]
YOUTH_GROUP = "15-34"

# Industry sectors in publication order.
SECTORS = [
    "Agriculture",
    "Mining",
    "Manufacturing",
    "Utilities",
    "Construction",
    "Trade",
    "Transport",
    "Finance",
    "Community and social services",
    "Private households",
]

# 'Table3.2': first row of each sector block; provinces follow at +1 to +9 in PROVINCES order.
INDUSTRY_SHEET = "Table3.2"
INDUSTRY_BLOCK_ROWS = {
    "Agriculture": 5,
    "Mining": 16,
    "Manufacturing": 27,
    "Utilities": 38,
    "Construction": 49,
    "Trade": 66,
    "Transport": 77,
    "Finance": 88,
    "Community and social services": 99,
    "Private households": 110,
}

# 'Table 2': unemployment rate by gender.
GENDER_SHEET = "Table 2"
GENDER_ROWS = {"Women": 50, "Men": 75}

# 'Table7c': youth not in employment, education or training, one row per province.
NEET_SHEET = "Table7c"
NEET_FIRST_ROW = 16

# 'Table3.1': national employment by sector, one row per sector.
SECTOR_TOTALS_SHEET = "Table3.1"
SECTOR_TOTALS_FIRST_ROW = 6

# Regional output workbook: 'Table 21' has four sections, each with a year header row and the
# provinces at +1 to +9 in PROVINCES order; years sit in columns 2 to 13.
GDP_SHEET = "Table 21"
GDP_SECTION_ROWS = {
    "current_price_rand": 3,
    "current_price_pct": 16,
    "constant_price_rand": 29,
    "constant_price_growth_pct": 42,
}
FIRST_YEAR_COL = 2
LAST_YEAR_COL = 13
GDP_METRICS_ALPHABETICAL = sorted(GDP_SECTION_ROWS)

# Sheets each workbook kind needs.
SURVEY_SHEETS = [LABOUR_SHEET, AGE_SHEET, INDUSTRY_SHEET, GENDER_SHEET, NEET_SHEET, SECTOR_TOTALS_SHEET]
OUTPUT_SHEETS = [GDP_SHEET]
SURVEY_KIND = "survey"
OUTPUT_KIND = "regional_output"


def sector_column_name(sector: str) -> str:
    """Column name of a sector in wide tables, such as 'community_and_social_services'."""
    return sector.lower().replace(" ", "_")


def province_rows(first_row: int) -> dict[str, int]:
    """Provinces on consecutive rows starting at first_row."""
    return {p: first_row + i for i, p in enumerate(PROVINCES)}
