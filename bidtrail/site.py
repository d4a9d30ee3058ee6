"""URLs and static text of the auction site."""

BASE_URL = "https://www.orvhall.example"

# Page paths relative to the base URL.
SALE_LIST_PAGE = "AuctionList.aspx"
SALE_PAGE = "AuctionDetails.aspx"
LOT_LIST_PAGE = "AuctionLots.aspx"
LOT_PAGE = "LotDetails.aspx"

# URL substrings that identify the state and seller icons on a sale list.
STATE_ICON = "s_"
SELLER_ICON = "a_"

# Text markers on a lot page: the label before the location, and the advert that may follow it.
LOCATION_LABEL = "Location of item:"
FINANCE_ADVERT = " Thinking of financing?"

# The placeholder that a gallery shows while the real image loads.
PLACEHOLDER_IMAGE = "preloader.gif"

# Default and maximum number of lots per lot list page.
DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 500
