"""Parsing and building the site's URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidtrail import site


def absolute_url(url: Column, base_url: str = site.BASE_URL) -> Column:
    """Prepend ``base_url`` unless the URL starts with lowercase ``http://`` or ``https://``."""
    prefixed_url = F.concat(F.lit(f"{base_url}/"), F.ltrim(url, F.lit("/")))
    return F.when(
        url.startswith("https://") | url.startswith("http://"), url
    ).otherwise(prefixed_url)


def extract_query_param(url: Column, name: str) -> Column:
    """Return the value after the first ``name=``, up to ``&`` or ``#``, or null if it is absent.

    The name also matches as a suffix of a longer one: ``aid`` in ``?said=3&aid=5`` returns 3.
    """
    value = F.regexp_extract(url, f"{re.escape(name)}=([^&#]*)", 1)
    return F.when(url.contains(f"{name}="), value)


def build_sale_list_url(base_url: str = site.BASE_URL) -> Column:
    return F.lit(f"{base_url}/{site.SALE_LIST_PAGE}")


def build_lot_list_url(
    auction_id: Column, base_url: str = site.BASE_URL, page_size: int | None = None
) -> Column:
    page_size_param = "" if page_size is None else f"&pgs={page_size}"
    url_prefix = F.lit(f"{base_url}/{site.LOT_LIST_PAGE}?smode=0&aid=")
    return F.concat(url_prefix, auction_id, F.lit(page_size_param))


def lot_url(
    auction_id: Column, lot_id: Column, base_url: str = site.BASE_URL
) -> Column:
    url_prefix = F.lit(f"{base_url}/{site.LOT_PAGE}?smode=0&aid=")
    return F.concat(
        url_prefix, F.url_encode(auction_id), F.lit("&lid="), F.url_encode(lot_id)
    )
