"""JSON and text checks on response bodies, as Column expressions over VARIANT.

Paths support field steps, ``[n]`` indexes and ``[*]`` wildcards
(``$.data.items[*].id``).  Bodies are parsed with ``try_parse_json`` so bad
JSON is null rather than an error, and variants keep JSON ``null`` apart
from an absent key: an absent match is SQL NULL, a JSON null is a variant
null whose JSON text is ``null``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = re.compile(r"\.([A-Za-z_][A-Za-z0-9_]*)|\[(\d+|\*)\]")


def _split(path: str) -> list[str]:
    """Path split at each ``[*]`` into plain sub-paths, validating the syntax."""
    if not path.startswith("$"):
        raise ValueError(f"JSON path must start with '$': {path!r}")
    pos, parts, current = 1, [], "$"
    while pos < len(path):
        m = _STEP.match(path, pos)
        if not m:
            raise ValueError(f"unsupported JSON path step at {path[pos:]!r}")
        if m.group(2) == "*":
            parts.append(current)
            current = "$"
        else:
            current += m.group(0)
        pos = m.end()
    parts.append(current)
    return parts


def _get(v: Column, sub: str) -> Column:
    return v if sub == "$" else F.try_variant_get(v, sub, "variant")


def _getter(sub: str):
    return lambda x: _get(x, sub)


def path_matches(body: Column, path: str) -> Column:
    """array<variant> of every match of ``path`` in ``body`` (null when the body is not JSON)."""
    parts = _split(path)
    v = F.try_parse_json(body)
    acc = F.when(v.isNotNull(), F.array(_get(v, parts[0])))
    for sub in parts[1:]:
        acc = F.flatten(F.transform(acc, lambda x: F.coalesce(F.try_variant_get(x, "$", "array<variant>"),
                                                             F.array().cast("array<variant>"))))
        acc = F.transform(acc, _getter(sub))
    return F.filter(acc, lambda x: x.isNotNull())


def extract(body: Column, path: str) -> Column:
    """JSON text of the match (an array of matches when the path has ``[*]``); null when absent."""
    matches = path_matches(body, path)
    if "[*]" in path:
        head = _get(F.try_parse_json(body), _split(path)[0])
        listed = F.concat(F.lit("["), F.array_join(F.transform(matches, lambda x: F.to_json(x)), ","), F.lit("]"))
        return F.when(head.isNotNull() & ~F.is_variant_null(head), listed)
    return F.when(F.size(matches) > 0, F.to_json(F.element_at(matches, 1)))


def is_json_content_type(content_type: Column) -> Column:
    return F.coalesce(F.lower(content_type).startswith("application/json"), F.lit(False))


def extract_payload(content_type: Column, body: Column, path: str) -> Column:
    """struct(parsed, result): the path's match for JSON bodies that parse, else the text as is."""
    parsed = is_json_content_type(content_type) & F.try_parse_json(body).isNotNull()
    return F.struct(parsed.alias("parsed"), F.when(parsed, extract(body, path)).otherwise(body).alias("result"))


def _type_of(x: Column) -> Column:
    return F.schema_of_variant(x)


def variant_equals(x: Column, expected) -> Column:
    """JSON value equality with a Python value: numbers compare numerically, text exactly."""
    t = _type_of(x)
    if expected is None:
        return F.is_variant_null(x)
    if isinstance(expected, bool):
        return (t == "BOOLEAN") & (F.try_variant_get(x, "$", "boolean") == F.lit(expected))
    if isinstance(expected, (int, float)):
        numeric = t.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
        return numeric & (F.try_variant_get(x, "$", "double") == F.lit(float(expected)))
    return (t == "STRING") & (F.try_variant_get(x, "$", "string") == F.lit(str(expected)))


#: No expected value: anything that the path finds matches.
ANYTHING = object()


def json_path_matches(body: Column, path: str, expected=ANYTHING) -> Column:
    """True when any match equals ``expected`` or, with none given, when anything matches."""
    matches = path_matches(body, path)
    if expected is ANYTHING:
        hit = F.size(matches) > 0
    else:
        hit = F.exists(matches, lambda x: variant_equals(x, expected))
    return F.coalesce(hit, F.lit(False))


def body_matches(body: Column, pattern: str) -> Column:
    """Regular-expression search anywhere in the body; null bodies do not match."""
    return F.coalesce(body.rlike(pattern), F.lit(False))


def backfill_key(extra: Column, source_key: str = "project", target_key: str = "project_id") -> Column:
    """struct(out, changed): copy a JSON object's key to a new name when that name is absent.

    Text that is not a JSON object is returned unchanged.
    """
    as_map = F.try_variant_get(F.try_parse_json(extra), "$", "map<string,variant>")
    needs = as_map.isNotNull() & F.map_contains_key(as_map, source_key) & ~F.map_contains_key(as_map, target_key)
    added = F.map_concat(as_map, F.create_map(F.lit(target_key), F.element_at(as_map, F.lit(source_key))))
    return F.struct(F.when(needs, F.to_json(added)).otherwise(extra).alias("out"),
                    F.coalesce(needs, F.lit(False)).alias("changed"))
