"""Validate JSON dumps of lot listings and parse them into typed rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from bidtrail.schemas import DOUBLE, STRING, STRING_ARRAY, columns

_NUMERIC_TYPE_PATTERN = r"BIGINT|DOUBLE|DECIMAL\(.*\)"
# Lot field -> (target type, pattern of allowed JSON types). VOID means null or missing.
_LOT_FIELDS = {
    "auction_id": (STRING, "STRING"),
    "lot_id": (STRING, "STRING"),
    "title": (STRING, "STRING|VOID"),
    "current_bid": (DOUBLE, f"{_NUMERIC_TYPE_PATTERN}|VOID"),
    "location": (STRING, "STRING|VOID"),
    "lot_images": (STRING_ARRAY, "ARRAY<STRING>|ARRAY<VOID>|VOID"),
    "url": (STRING, "STRING"),
}
# Read leaf fields as variants, because the JSON reader would silently coerce numbers to strings.
_DOCUMENT_SCHEMA = columns(
    total_lots=VariantType(),
    lots=ArrayType(columns(**dict.fromkeys(_LOT_FIELDS, VariantType()))),
)
_ENVELOPE_SCHEMA = columns(
    documents=ArrayType(_DOCUMENT_SCHEMA), seal=STRING, damage=STRING
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def validate_dumps(dumps: DataFrame) -> DataFrame:
    """Return each dump with typed ``lots`` if valid, or its ``body`` and a rejection ``reason``."""
    body, parsed = F.col("body"), F.col("read")
    # The JSON reader ignores anything after the first value. To detect trailing content, wrap the
    # body in an envelope ending with its checksum, which is only parsed if nothing is left over.
    checksum = F.md5(body)
    envelope = F.concat(
        F.lit('{"documents":['), body, F.lit('],"seal":"'), checksum, F.lit('"}')
    )
    parse_expr = F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)

    is_well_formed = (
        parsed["damage"].isNull()
        & (parsed["seal"] == checksum)
        & (F.size(parsed["documents"]) == 1)
    )
    document = F.get(parsed["documents"], 0)
    lots = document["lots"]
    total = document["total_lots"]
    total_matches = _has_type(total, _NUMERIC_TYPE_PATTERN) & (
        total.try_cast("double") == F.size(lots)
    )
    reason = (
        F.when(body.isNull(), "no_body")
        .when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(lots.isNull(), "no_lot_list")
        .when(~total_matches.eqNullSafe(True), "wrong_total")
        .when(~F.forall(lots, _is_valid_lot), "bad_lot")
    )
    validated_dumps = dumps.withColumn("read", parse_expr).withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    return validated_dumps.select(
        "dump_id",
        "dumped_at",
        F.when(~is_valid, body).alias("body"),
        "reason",
        F.when(is_valid, F.transform(lots, _cast_lot)).alias("lots"),
    )


def dumped_lots(validated_dumps: DataFrame, sales: DataFrame) -> DataFrame:
    """Explode valid dumps into one row per lot and look up the auctioneer in the stored sales."""
    lots = validated_dumps.select("dump_id", F.posexplode("lots")).select(
        "dump_id", "pos", "col.*"
    )
    return lots.join(
        sales.select("auction_id", "auctioneer"), "auction_id", "left"
    ).select(
        "dump_id",
        (F.col("pos") + 1).alias("page_pos"),
        *["auction_id", "lot_id", "auctioneer", "title", "current_bid", "location"],
        F.coalesce("lot_images", F.array().cast(STRING_ARRAY)).alias("lot_images"),
        "url",
    )


def _has_type(value: Column, type_pattern: str) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).rlike(
        f"^(?:{type_pattern})$"
    )


def _is_valid_lot(lot: Column) -> Column:
    type_checks = [
        _has_type(lot[name], type_pattern)
        for name, (_, type_pattern) in _LOT_FIELDS.items()
    ]
    has_null_image = F.exists(
        lot["lot_images"].try_cast(STRING_ARRAY), lambda image: image.isNull()
    )
    return reduce(and_, type_checks) & ~has_null_image.eqNullSafe(True)


def _cast_lot(lot: Column) -> Column:
    fields = [
        lot[name].try_cast(data_type).alias(name)
        for name, (data_type, _) in _LOT_FIELDS.items()
    ]
    return F.struct(*fields)
