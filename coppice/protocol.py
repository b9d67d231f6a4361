"""Field survey protocol constants: keys, labels, code ranges and known corrections.

Operators use these values as defaults, so a study with a different protocol can override them.
"""

from datetime import date

PLOT = ["site_no", "plot_no"]
VISIT = ["site_no", "plot_no", "wave"]
SITE_WAVE = ["site_no", "wave"]

# Nominal year of each survey wave. The old field sheets cover the first two waves, the new ones the last.
WAVE_YEARS = {1: 1971, 2: 2001, 3: 2022}
WAVES = tuple(WAVE_YEARS)
OLD_WAVES = (1, 2)
NEW_WAVE = 3

# Growth forms that count as ground flora: forb, fern, grass, other monocot, sedge and woody.
GROUND_FLORA_FORMS = ("f", "fe", "g", "m", "s", "w")
COVER_FORMS = {
    "forb_cover": "f",
    "fern_cover": "fe",
    "grass_cover": "g",
    "wood_cover": "w",
}
FOCAL_TAXA = {"bramble": "Rubus fruticosus agg."}
BRYOPHYTE_MARK = "b"

# Regions that have a list of ancient woodland indicator (AWI) species.
INDICATOR_REGIONS = (
    "SouthWest",
    "South",
    "SouthEast",
    "East",
    "WalesandNW",
    "NorthernIreland",
    "Scotland",
    "NorthEast",
    "EastMidlands",
)

# Residuals are reported by country in Scotland and Wales, and by merged indicator region elsewhere.
REPORTING_COUNTRIES = ("Scotland", "Wales")
REPORTING_MERGES = {
    "EastMidlands": "NorthEast",
    "South": "SouthEast",
    "East": "SouthEast",
    "WalesandNW": "NorthWest",
}

# Stems are tallied in 39 diameter classes of 5 cm. Shrubs and saplings are measured in two plot quarters.
DIAMETER_CLASS_CM = 5
DIAMETER_CLASSES = 39
FULL_QUARTERS = (1, 3)
TREE_ONLY_QUARTERS = (2, 4)
TREELESS_MARK = "None"
TREE_SPELLINGS = {"Aesculus hippocastanus": "Aesculus hippocastanum"}

# The host species (ash) and the keyword that identifies ash dieback in field notes.
HOST_SPECIES = ("Fraxinus excelsior",)
DISEASE_KEYWORD = "Chala"
DISEASED, NOT_DISEASED = "Present", "Not present"
EXPOSURES = ("NoAsh", "NotPresent", "Present")

# Deer browsing risk levels in ascending order. Sites rated as having no deer map to "Low".
DEER_LEVELS = ("Low", "Moderate", "High")
DEER_ALIASES = {"None": "Low"}

# Tree regeneration checkboxes are identified by a code group on the new sheets and a code range on the old ones.
NEW_REGENERATION_GROUP = "B"
NEW_REGENERATION_CODES_BELOW = 100
OLD_REGENERATION_CODES = (15, 34)
YOUNG_ASH_CODE = 16
NEW_PLOT_SHEET = "Plot description"
OLD_PLOT_SHEET = "Plot descriptions"

# The label of the date field on the new sheets, the agreed first-wave dates for five sites, and one
# manually entered visit as (site, plot, wave, day of year, disease status).
START_DATE_TITLE = "Survey start date"
FIRST_WAVE_DATES = {
    53: date(1971, 9, 8),
    68: date(1971, 8, 23),
    72: date(1971, 9, 20),
    90: date(1971, 7, 15),
    99: date(1971, 9, 13),
}
HAND_ENTERED_VISITS = ((71, 6, 3, 182, NOT_DISEASED),)

# Models use the centred and scaled survey day: (day of year - 200) / 30.
DAY_CENTRE, DAY_SCALE = 200, 30
