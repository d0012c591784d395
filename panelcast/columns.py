"""Column groups shared across pipeline stages."""

LOCATION = ("province", "city")
GEOGRAPHY = (*LOCATION, "district")
PERIOD = ("year", "date", "quarter")
PACK = ("market", "atc3", "molecule", "packid")

PANEL_KEY = (*PERIOD, "pchc", *PACK)
PANEL_COLUMNS = (*PANEL_KEY, *GEOGRAPHY, "units", "sales")
PROJECTION_KEY = ("year", "quarter", *LOCATION, *PACK)

DELIVERY_KEY = (
    "pack_id",
    "channel",
    "province",
    "city",
    "date",
    "atc3",
    "mkt",
    "molecule_desc",
    "prod_desc",
    "pck_desc",
    "corp_desc",
)
DELIVERY_MEASURES = ("sales", "units", "dosage_units")
DELIVERY_ORDER = ("date", "province", "city", "pack_id")

DASHBOARD_LABELS = (
    "channel",
    "mkt",
    "date",
    "province",
    "city",
    "atc3",
    "category",
    "molecule_desc",
    "prod_desc",
    "pck_desc",
    "pack_id",
    "corp_desc",
)
DASHBOARD_ORDER = ("channel", "date", "province", "city", "mkt", "pack_id")
DASHBOARD_CELL_KEY = (
    "channel",
    "mkt",
    "date",
    "province",
    "city",
    "pack_id",
    "measurement",
)
