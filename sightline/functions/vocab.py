"""Fixed vocabularies of the observation data contract.

These lists are part of the data contract of the Norwegian species-observation
export and its reports; they must stay exactly as written here, in this order.
"""

# Red-list and alien-species categories, in canonical (priority) order.
CATEGORIES = [
    "RE", "CR", "EN", "VU", "NT", "LC", "DD", "SE", "HI", "PH", "LO", "NK", "NA", "NE", "Unknown",
]

# Category groups used by the overview report.
THREATENED = ["CR", "EN", "VU"]
REDLISTED = ["CR", "EN", "VU", "NT"]
ALIEN = ["SE", "HI", "PH", "LO", "NK"]

# Value class per red-list category (categories not listed give Ingen; unknown codes give null).
REDLIST_VALUE = {
    "CR": "Svært stor verdi",
    "EN": "Svært stor verdi",
    "VU": "Stor verdi",
    "NT": "Middels verdi",
    "LC": "Noe verdi",
}
NO_VALUE = "Ingen"

# Conservation value classes, highest first (priority order of the clean table).
VALUE_CLASSES = ["Svært stor verdi", "Stor verdi", "Middels verdi", "Noe verdi", "Ingen"]

# Value classes in map draw order (lowest drawn first).
VALUE_DRAW_ORDER = [
    "Uten betydning for KU", "Ikke definert", "Noe verdi", "Middels verdi", "Stor verdi", "Svært stor verdi",
]

# Behaviours in map draw order (lowest priority drawn first).
BEHAVIOUR_DRAW_ORDER = ["dead", "moving", "stationary", "feeding", "possiblereproductive", "reproductive"]

# Management criteria: (output column, display name, source column of the criteria table),
# in the order the criteria summary lists them.
CRITERIA = [
    ("Ansvarsarter", "Ansvarsarter", "kriterium_ansvarsart"),
    ("Andre_spesielt_hensynskrevende_arter", "Andre spesielt hensynskrevende arter",
     "kriterium_andre_spesielt_hensynskrevende_arter"),
    ("Hensynskrevende_arter", "Hensynskrevende arter", "kriterium_hensynskrevende_arter"),
    ("Spesielle_okologiske_former", "Spesielle økologiske former", "kriterium_spesielle_okologiske_former"),
    ("Datamangel", "Datamangel", "kriterium_dd"),
    ("Prioriterte_arter", "Prioriterte arter", "kriterium_prioriterte_arter"),
    ("Fredete_arter", "Fredete arter", "kriterium_fredete_arter"),
    ("Fremmede_arter", "Fremmede arter", "kriterium_fremmede_arter"),
]

# Criteria flag columns in the order of the clean table.
CRITERIA_TABLE_ORDER = [
    "Andre_spesielt_hensynskrevende_arter", "Hensynskrevende_arter", "Spesielle_okologiske_former",
    "Prioriterte_arter", "Fredete_arter", "Datamangel", "Ansvarsarter", "Fremmede_arter",
]

# The three management flags shown as chart markers, in marker order.
MARKER_FLAGS = ["Ansvarsarter", "Andre_spesielt_hensynskrevende_arter", "Prioriterte_arter"]

# Taxonomic ranks kept from a taxon document.
RANKS = ["Kingdom", "Phylum", "Class", "Order", "Family", "Genus"]

# Month labels, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Des"]

# Red-list category display names for the category chart, in chart order.
CATEGORY_CHART = [
    ("LC", "Livskraftig"),
    ("NT", "Nær truet"),
    ("VU", "Sårbar"),
    ("EN", "Sterkt truet"),
    ("CR", "Kritisk truet"),
    ("DD", "Datamangel"),
    ("NE", "Ikke vurdert"),
    ("NA", "Ikke egnet"),
]

# Threat order of the species report: these first, all other categories tied after.
SPECIES_REPORT_ORDER = ["CR", "EN", "VU", "NT", "LC"]

# Category order of the ranking chart and its legend.
RANKING_CATEGORY_ORDER = [
    "CR", "EN", "VU", "NT", "LC", "DD", "NR", "SE", "HI", "PH", "LO", "NK", "NA", "Unknown",
]

# Columns every raw export must carry (extra columns are allowed).
REQUIRED_EXPORT_COLUMNS = [
    "category", "validScientificNameId", "validScientificName", "preferredPopularName", "taxonGroupName",
    "collector", "dateTimeCollected", "locality", "coordinateUncertaintyInMeters", "municipality", "county",
    "individualCount", "latitude", "longitude", "geometry", "scientificNameRank", "behavior",
]

# Rank given to values outside a vocabulary, so they sort after every listed value.
UNLISTED_RANK = 999
