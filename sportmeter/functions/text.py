"""Text expressions: the canonical region key, survey label weights, keyword tests, addresses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity weight of each answer label of the national survey, from "does no sport or physical
# activity" (0) to "practises sport continuously" (3).
SURVEY_LABEL_WEIGHTS: dict[str, int] = {
    "non praticano sport, né attività fisica": 0,
    "solo qualche attività fisica": 1,
    "in modo saltuario": 2,
    "in modo continuativo": 3,
}

# Lower-case fragments that mark survey territories which are not regions: autonomous
# provinces, macro-areas, the national total and metropolitan areas.
NON_REGION_FRAGMENTS: tuple[str, ...] = (
    "trento", "bolzano", "0", "area", "mezzogiorno", "nord", "sud", "isole", "centro", "italia",
)

# Lower-case fragments of the northern territories picked out by the survey exploration.
NORTHERN_FRAGMENTS: tuple[str, ...] = (
    "lombardia", "emilia", "trento", "bolzano", "friuli", "liguria", "aosta", "piemonte", "veneto",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_key(c: Column | str) -> Column:
    """Canonical join key of a region spelling.

    The text before the first '/', hyphens as spaces, runs of spaces collapsed, trimmed and
    lower-cased; accents are kept. 'Valle-Alta/Südtal', 'Valle Alta / Südtal' and 'Valle-Alta'
    all give 'valle alta'. A blank spelling gives NULL so that it never matches.
    """
    head = F.substring_index(_col(c), "/", 1)
    spaced = F.regexp_replace(head, "-", " ")
    collapsed = F.regexp_replace(spaced, " +", " ")
    key = F.lower(F.trim(collapsed))
    return F.nullif(key, F.lit(""))


def label_weight(c: Column | str, weights: Mapping[str, int] | None = None) -> Column:
    """Weight of a survey answer label; an unknown label raises an error when evaluated."""
    weights = SURVEY_LABEL_WEIGHTS if weights is None else weights
    pairs = []
    for label, weight in weights.items():
        pairs += [F.lit(label), F.lit(int(weight))]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(c))
    return F.when(looked_up.isNotNull(), looked_up).otherwise(
        F.raise_error(F.concat(F.lit("unknown survey answer label: "), F.coalesce(_col(c), F.lit("NULL"))))
    ).cast("int")


def keyword_match(c: Column | str, keywords: Sequence[str]) -> Column:
    """True when the lower-cased text contains any of the keywords."""
    lowered = F.lower(_col(c))
    test = F.lit(False)
    for k in keywords:
        test = test | F.contains(lowered, F.lit(k.lower()))
    return test


def address(*parts: Column | str, country: str = "Italy") -> Column:
    """Postal-style lookup address: the parts and the country joined by ', ', NULL parts left out."""
    return F.concat_ws(", ", *[_col(p) for p in parts], F.lit(country))


def point(lat: Column | str, lng: Column | str) -> Column:
    """A point as struct(lat, lng), the coordinates parsed from text; blank text gives NULL."""
    return F.struct(
        _col(lat).cast("string").try_cast("double").alias("lat"),
        _col(lng).cast("string").try_cast("double").alias("lng"),
    )


def point_text(lat: Column | str, lng: Column | str) -> Column:
    """A point as the text '(lat, lng)', latitude first, for a database point column."""
    p = point(lat, lng)
    return F.when(p["lat"].isNotNull() & p["lng"].isNotNull(),
                  F.concat(F.lit("("), p["lat"].cast("string"), F.lit(", "), p["lng"].cast("string"), F.lit(")")))
