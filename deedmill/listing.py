"""Constants for deed listings: column names, keys and deed types."""

# The nine listing columns, in order, mapped to their headers on the portal.
SOURCE_HEADERS = {
    "serial_no": "अनु क्र.",
    "doc_no": "दस्त क्र.",
    "doc_type": "दस्त प्रकार",
    "office": "दू. नि. कार्यालय",
    "reg_year": "वर्ष",
    "executant": "लिहून देणार",
    "claimant": "लिहून घेणार",
    "other_info": "इतर माहीती",
    "index2_url": "सूची क्र. २",
}
CELLS = tuple(SOURCE_HEADERS)
CELLS_BY_HEADER = {header: column for column, header in SOURCE_HEADERS.items()}

# Accepted names for a stored table's row index column; pandas writes the second.
INDEX_COLUMNS = ("row_index", "index")

# HTML markers the portal uses for a listing row, the result count and the link to a deed's extract.
ROW_ID = "tbdata"
TOTAL_ID = "total"
LINK_LABEL = SOURCE_HEADERS["index2_url"]

TEXT_CELLS = ("doc_type", "office", "executant", "claimant", "other_info")
PARTY_CELLS = ("executant", "claimant")

# English tables label the executant (grantor) as the buyer because downstream consumers expect it.
# In a sale the executant is actually the seller, which SALE_PARTY_NAMES reflects.
PARTY_NAMES = {"executant": "buyer_name", "claimant": "seller_name"}
SALE_PARTY_NAMES = {"executant": "seller_name", "claimant": "buyer_name"}
ENGLISH_CELLS = tuple(PARTY_NAMES.get(column, column) for column in CELLS)

# Maps the two machine-translated party headers to their column names.
TRANSLATED_PARTY_HEADERS = {
    "Will write": "buyer_name",
    "Will write down": "seller_name",
}

PLACE = ("district", "taluka", "village")
SEARCH_SCOPE = ("search_year", *PLACE)

# The natural key of a scraped deed, and the columns that can change between scrapes.
DEED_KEY = ("office", "reg_year", "doc_no")
DEED_VALUES = ("doc_type", "executant", "claimant", "other_info", "index2_url")

SALE = "खरेदीखत"
GIFT = "बक्षीसपत्र"
MORTGAGE = "गहाणखत"
RELEASE = "गहाणमुक्ती"
