"""Recover the area of malformed addresses using places learned from well-formed ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import with_column_no_pushdown
from tallyfold.functions.text import lower, words
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.plans.people import AREA_LEVELS
from tallyfold.session import materialize

# Names are delimited by Unicode whitespace or an ASCII, full-width or ideographic comma.
_NAME_PATTERN = r"[^\s\p{Z},，、]+"

# Maps the levels present in a malformed address to its repair status.
_STATUS_BY_ADDRESS_FORMAT = {
    ("province", "city", "district"): "separators_repaired",
    ("city", "district"): "province_missing",
    ("province", "district"): "city_missing",
    ("province", "city"): "district_missing",
    ("province",): "province_only",
}
# A name is considered misplaced if it occurs this many times as often at a later level.
_MISPLACED_ODDS = 4
# The fraction of matching addresses that must agree before a missing level is imputed.
_MIN_AGREEMENT = 0.8


def repair_areas(people: DataFrame) -> DataFrame:
    """Return each person's lowercase `province`, `city` and `district`, with a `status`.

    The status is `well_formed`, `separators_repaired`, `province_missing`, `city_missing`,
    `district_missing`, `province_only` or `unknown`. A missing level is imputed if the known
    places identify it with high confidence, and stays null otherwise. It is never imputed when the
    address has other text in that position. As long as the places are small enough to broadcast,
    only the malformed addresses are shuffled.
    """
    places = materialize(learn_places(people))
    place_lookup = broadcast_if_small(
        places.withColumn("head", F.concat_ws(" ", *AREA_LEVELS))
    )
    address_prefix = F.array_join(F.slice(words("addr"), 1, len(AREA_LEVELS)), " ")
    addresses = with_column_no_pushdown(
        people.select("id", "addr"), "head", address_prefix
    )
    well_formed = addresses.join(place_lookup, "head").withColumn(
        "status", F.lit("well_formed")
    )
    repaired = _repair_addresses(
        addresses.join(place_lookup, "head", "left_anti"),
        materialize(_spellings(places)),
    )
    return well_formed.select(*repaired.columns).union(repaired)


def learn_places(people: DataFrame) -> DataFrame:
    """Infer the valid (province, city, district) combinations, each with its `people` count.

    An address missing a level or separator may still start with three names, shifted left. These
    names are filtered out because they occur more often in another role: at a later position, or
    split into several names. A name is never rejected just for being rare.
    """
    name_cols = (
        F.get("names", index).alias(level)
        for index, level in enumerate([*AREA_LEVELS, "street"])
    )
    prefix_counts = materialize(
        with_column_no_pushdown(people, "names", _leading_names(len(AREA_LEVELS) + 1))
        .filter(F.size("names") >= len(AREA_LEVELS))
        .groupBy(*name_cols)
        .agg(F.count("*").alias("people"))
    ).withColumns(
        {"two_in_one": F.concat(*AREA_LEVELS[:2]), "all_in_one": F.concat(*AREA_LEVELS)}
    )
    provinces = _count_name_roles(
        prefix_counts,
        as_province=["province"],
        as_city=["city"],
        as_two=["two_in_one"],
        as_three=["all_in_one"],
    ).filter(
        F.col("as_province") * _MISPLACED_ODDS > F.expr("as_city + as_two + as_three")
    )
    cities = _count_name_roles(
        prefix_counts,
        in_city=["province", "city"],
        after_province=["city", "district"],
        around_city=["province", "district"],
    ).filter(
        (F.col("in_city") > F.col("after_province"))
        & (F.col("in_city") * _MISPLACED_ODDS > F.col("around_city"))
    )
    districts = _count_name_roles(
        prefix_counts,
        as_district=list(AREA_LEVELS),
        as_street=["province", "city", "street"],
    ).filter(F.col("as_district") * _MISPLACED_ODDS > F.col("as_street"))
    return districts.join(
        cities.join(provinces, "province"), ["province", "city"]
    ).select(*AREA_LEVELS, F.col("as_district").alias("people"))


def _leading_names(count: int = len(AREA_LEVELS)) -> Column:
    return F.slice(
        F.regexp_extract_all(lower("addr"), F.lit(_NAME_PATTERN), 0), 1, count
    )


def _count_name_roles(prefix_counts: DataFrame, **roles: list[str]) -> DataFrame:
    """Count the people whose address has each name or name combination in each role's columns."""
    keys = next(iter(roles.values()))
    role_structs = [
        F.struct(
            F.lit(role).alias("role"),
            *(F.col(level).alias(key) for level, key in zip(levels, keys)),
        )
        for role, levels in roles.items()
    ]
    return (
        prefix_counts.select("people", F.inline(F.array(*role_structs)))
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum(if(role = '{role}', people, 0))").alias(role)
                for role in roles
            )
        )
    )


def _spellings(places: DataFrame) -> DataFrame:
    """Map each separator-free spelling of a place to its most likely area."""
    variants = [
        F.struct(F.concat(*levels).alias("spelling"), F.lit(status).alias("status"))
        for levels, status in _STATUS_BY_ADDRESS_FORMAT.items()
    ]
    best_matches = (
        places.select("*", F.inline(F.array(*variants)))
        .groupBy("spelling")
        .agg(
            F.max(F.struct("people", "status", *AREA_LEVELS)).alias("place"),
            F.sum("people").alias("all_people"),
        )
        .select("spelling", "place.*", "all_people")
    )

    def has_level(level: str) -> Column:
        return F.col("status").isin(
            [
                status
                for levels, status in _STATUS_BY_ADDRESS_FORMAT.items()
                if level in levels
            ]
        )

    # An address without a district may refer to an unseen place, so add a pseudocount of one.
    smoothed_total = F.col("all_people") + F.when(has_level("district"), 0).otherwise(1)
    is_confident = F.col("people") >= smoothed_total * _MIN_AGREEMENT

    def build_area(can_impute: Column) -> Column:
        level_cols = (
            F.when(has_level(level) | can_impute, F.col(level)).alias(level)
            for level in AREA_LEVELS
        )
        return F.struct(*level_cols, "status")

    # If a spelling has no district, the text after it may be an unseen district.
    return best_matches.select(
        "spelling",
        build_area(is_confident).alias("if_alone"),
        build_area(is_confident & has_level("district")).alias("if_followed"),
    )


def _repair_addresses(malformed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Match each address to a known spelling by longest prefix.

    A match must end on a name boundary, unless it falls within the first token, which may be
    several concatenated names. Otherwise a street named after a district would match that district.
    """
    max_length = spellings.agg(F.max(F.length("spelling"))).first()[0] or 1
    tokens = F.col("names")
    first_token = F.get("names", 0)
    token_prefixes = F.transform(
        tokens, lambda _, index: F.array_join(F.slice(tokens, 1, index + 1), "")
    )
    lengths = F.sequence(F.lit(1), F.least(F.length(first_token), F.lit(max_length)))
    char_prefixes = F.transform(lengths, lambda length: F.left(first_token, length))
    prefixes = F.array_union(token_prefixes, char_prefixes)
    is_full_match = F.col("spelling") == F.array_join(tokens, "")
    area = F.when(is_full_match, F.col("if_alone")).otherwise(F.col("if_followed"))
    best_match = F.max_by(area, F.length("spelling"))
    return (
        malformed.withColumn("names", _leading_names())
        .select("id", "addr", "names", F.explode_outer(prefixes).alias("start"))
        .join(
            broadcast_if_small(spellings), F.col("start") == F.col("spelling"), "left"
        )
        .groupBy("id", "addr")
        .agg(best_match.alias("area"))
        .select("id", "addr", "area.*")
        .fillna({"status": "unknown"})
    )
