"""Reading archived nearby-search response bodies with Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; every later access navigates
the binary variant instead of re-parsing text. Fields are read strictly by
JSON type: a string where a number belongs (``"rating": "4,5"``) reads as
NULL rather than being coerced, and a review count written as a whole-valued
decimal (``12.0``) reads as 12. ``from_json`` is not used because one
wrong-typed field inside ``results`` would null the whole array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"

# Element fields the collectors read, by expected JSON type.
STRING_FIELDS = {"place_id": "$.place_id", "name": "$.name", "address": "$.vicinity",
                 "business_status": "$.business_status"}
NUMBER_FIELDS = {"rating": "$.rating", "user_ratings_total": "$.user_ratings_total",
                 "latitude": "$.geometry.location.lat", "longitude": "$.geometry.location.lng"}


def json_type(v: Column, path: str) -> Column:
    """The JSON type name of the value at ``path`` (STRING, BIGINT, DECIMAL(..), OBJECT<..>, VOID)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def present(v: Column, path: str) -> Column:
    """True when ``path`` holds a non-null JSON value."""
    t = json_type(v, path)
    return t.isNotNull() & (t != "VOID")


def string_at(v: Column, path: str) -> Column:
    """The string at ``path``; NULL when absent or not a JSON string."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def double_at(v: Column, path: str) -> Column:
    """The number at ``path`` as a double; NULL when absent or not a JSON number."""
    return F.when(json_type(v, path).rlike(NUMERIC_TYPE), F.try_variant_get(v, path, "double"))


def count_at(v: Column, path: str) -> Column:
    """A whole number at ``path`` as a bigint (``12.0`` counts as 12); NULL otherwise."""
    d = F.when(json_type(v, path).rlike(NUMERIC_TYPE), F.try_variant_get(v, path, "decimal(38,9)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def with_object(pages: DataFrame, name: str) -> DataFrame:
    """``pages`` with the JSON object of their ``body`` as variant ``name``; NULL if it isn't one.

    The body is parsed as the one element of an array, because ``try_parse_json``
    ignores text after a value: anything after the object makes the body unreadable.
    Of a key that an object repeats, the last value counts. By default Spark rejects such
    objects; it looks that setting up when the expression is written, so the session
    gets its own setting back at once.
    """
    conf, setting = pages.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        parsed = pages.withColumn(name, F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    finally:
        conf.set(setting, before)
    is_object = (F.size(name) == 1) & F.col("body").rlike(r"^\s*\{")
    return parsed.withColumn(name, F.try_variant_get(name, "$", "array<variant>")).withColumn(name, F.when(is_object, F.col(name)[0]))


def element_is_null(e: Column) -> Column:
    return e.isNull() | F.is_variant_null(e)


def field_types(e: Column) -> Column:
    """A struct of the JSON type names of the collector fields of one result element.

    Each type is looked up once; checks that need several types read this
    struct instead of navigating the element again (lambda bodies over arrays
    are evaluated without common-subexpression elimination).
    """
    return F.struct(*[json_type(e, p).alias(k) for k, p in {**STRING_FIELDS, **NUMBER_FIELDS}.items()])


def types_mistyped(t: Column) -> Column:
    """True when a ``field_types`` struct holds a present field of the wrong JSON type."""
    def wrong(name: str, fits: Column) -> Column:
        return t[name].isNotNull() & (t[name] != "VOID") & ~fits
    checks = [wrong(k, t[k] == "STRING") for k in STRING_FIELDS]
    checks += [wrong(k, t[k].rlike(NUMERIC_TYPE)) for k in NUMBER_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def element_unusable(e: Column) -> Column:
    """An element that is NULL, not an object, lacks a string place_id, or holds a
    non-numeric rating/latitude/longitude or a review count that is not a whole number."""
    not_object = ~F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
    no_id = json_type(e, "$.place_id").isNull() | (json_type(e, "$.place_id") != "STRING")
    bad_num = [
        present(e, p) & ~json_type(e, p).rlike(NUMERIC_TYPE)
        for k, p in NUMBER_FIELDS.items() if k != "user_ratings_total"
    ]
    p = NUMBER_FIELDS["user_ratings_total"]
    bad_count = present(e, p) & count_at(e, p).isNull()
    out = element_is_null(e) | not_object | no_id | bad_count
    for c in bad_num:
        out = out | c
    return out


def hit_fields(e: Column) -> list[Column]:
    """The eight place fields of one result element, with the collectors' names."""
    return [
        string_at(e, STRING_FIELDS["place_id"]).alias("place_id"),
        string_at(e, STRING_FIELDS["name"]).alias("name"),
        string_at(e, STRING_FIELDS["address"]).alias("address"),
        double_at(e, NUMBER_FIELDS["rating"]).alias("rating"),
        count_at(e, NUMBER_FIELDS["user_ratings_total"]).alias("user_ratings_total"),
        string_at(e, STRING_FIELDS["business_status"]).alias("business_status"),
        double_at(e, NUMBER_FIELDS["latitude"]).alias("latitude"),
        double_at(e, NUMBER_FIELDS["longitude"]).alias("longitude"),
    ]
