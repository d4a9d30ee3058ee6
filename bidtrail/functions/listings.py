"""Sale and lot fields derived from multiple page elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidtrail import site
from bidtrail.functions.text import null_if_empty, squeeze
from bidtrail.functions.urls import absolute_url


def extract_state_from_icons(icons: Column) -> Column:
    """Return the title of the last state icon in an array of (src, title) structs."""
    state_icons = F.filter(icons, lambda icon: icon["src"].contains(site.STATE_ICON))
    return F.try_element_at(state_icons, F.lit(-1))["title"]


def extract_seller_from_icons(icons: Column) -> Column:
    """Return the title of the last seller icon, ignoring any that also match as a state icon."""
    non_state_icons = F.filter(
        icons, lambda icon: ~icon["src"].contains(site.STATE_ICON)
    )
    seller_icons = F.filter(
        non_state_icons, lambda icon: icon["src"].contains(site.SELLER_ICON)
    )
    return F.try_element_at(seller_icons, F.lit(-1))["title"]


def location_from_lines(lines: Column) -> Column:
    """Extract the location from the lines that contain a bold location label, in page order.

    Lines that contain only the label are skipped. The first remaining line is used, and the
    result is null unless that line starts with the label.
    """
    first_line = F.get(
        F.array_remove(F.transform(lines, squeeze), site.LOCATION_LABEL), 0
    )
    return null_if_empty(
        F.regexp_extract(first_line, rf"\A\Q{site.LOCATION_LABEL}\E ?(.*)", 1)
    )


def location_from_description(description: Column) -> Column:
    """Extract the text between the location label and finance advert of a cleaned description."""
    after_label = F.regexp_extract(
        description, rf"(?s)\Q{site.LOCATION_LABEL}\E(.*)", 1
    )
    location = F.trim(F.substring_index(after_label, site.FINANCE_ADVERT, 1))
    return null_if_empty(F.rtrim(location, F.lit(".")))


def image_list(sources: Column, base_url: str = site.BASE_URL) -> Column:
    """Return a gallery's absolute image URLs in order, without duplicates or placeholders."""
    urls = F.transform(sources, lambda source: absolute_url(source, base_url))
    return F.array_distinct(
        F.filter(urls, lambda url: ~url.contains(site.PLACEHOLDER_IMAGE))
    )


def resolve_cover_image(cover: Column, images: Column) -> Column:
    """Return the cover image from the lot list, falling back to the first gallery image."""
    return F.coalesce(cover, F.get(images, 0))


def null_if_empty_array(items: Column) -> Column:
    return F.when(F.size(items) > 0, items)
