"""The project catalog and the language-model list, parsed from raw JSON fetches.

The catalog service is polled and every response is kept in `catalog_fetches`
(fetch_id, fetched_at, endpoint, status, body).  Parsing happens on the
executors with `from_json`; the driver only ever sees the verdict on a single
fetch, never a document body.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsfunnel import schemas
from newsfunnel.functions.time import as_datetime, ntz_literal
from newsfunnel.sources.versions import VersionedTable

_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_PROJECTS = T.ArrayType(schemas.PROJECT)
_LANGUAGE_MODELS = T.ArrayType(schemas.LANGUAGE_MODEL)


class CatalogError(ValueError):
    """A fetched catalog document cannot be used."""


def _has_required_keys(objects: Column) -> Column:
    return F.forall(
        objects,
        lambda m: F.coalesce(
            F.map_contains_key(m, "id")
            & F.map_contains_key(m, "language_model_id")
            & F.map_contains_key(m, "rss_url"),
            F.lit(False),
        ),
    )


def _is_json_array(body: str) -> Column:
    """Whether a text is one JSON array and nothing else.

    The parser stops behind the first value it finds, so the text is parsed
    inside an object and inside an array: what follows it breaks one of them.
    """
    options = {"allowSingleQuotes": "false"}
    in_object = F.from_json(F.concat(F.lit('{"d":'), body, F.lit("}")), "struct<d:array<string>>", options)["d"]
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<string>>", options)
    return F.coalesce(in_object.isNotNull() & (F.size(in_array) == 1) & in_array[0].isNotNull(), F.lit(False))


def _verdict_columns() -> list[Column]:
    """parses, object_count and accepted, computed from the fetch's own columns."""
    length = F.when(_is_json_array("body"), F.json_array_length("body"))
    objects = F.from_json("body", _OBJECTS)
    all_objects = objects.isNotNull() & F.forall(objects, lambda m: m.isNotNull())
    projects_ok = (length > 0) & all_objects & _has_required_keys(objects)
    accepted = (F.col("status") == 200) & length.isNotNull() & F.when(
        F.col("endpoint") == schemas.PROJECTS_ENDPOINT, projects_ok
    ).when(F.col("endpoint") == schemas.LANGUAGE_MODELS_ENDPOINT, all_objects).otherwise(F.lit(False))
    return [
        length.isNotNull().alias("parses"),
        length.cast("long").alias("object_count"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    ]


def audit_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch: does the body parse, how many objects, would it be accepted.

    `parses` is true for valid JSON whose top level is an array; `object_count`
    is its length.  A projects.json fetch is accepted with status 200 and a
    non-empty array of objects that all have the keys id, language_model_id
    and rss_url (null values pass).  A language_models.json fetch is accepted
    with status 200 and an array of objects.
    """
    return fetches.select("fetch_id", "fetched_at", "endpoint", "status", *_verdict_columns())


def _with_verdict(fetches: DataFrame) -> DataFrame:
    return fetches.select("*", *_verdict_columns())


def _latest(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("fetched_at"), F.desc("fetch_id")).limit(1)


def _explode_projects(fetch: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    projects = fetch.select(*keep, F.explode(F.from_json("body", _PROJECTS)).alias("p"))
    return projects.select(*keep, *[F.col(f"p.{c}").alias(c) for c in schemas.PROJECT_COLUMNS])


def current_catalog(fetches: DataFrame) -> DataFrame:
    """Projects of the latest accepted projects.json fetch (by fetched_at, then fetch_id)."""
    return _explode_projects(_latest(_accepted_projects(fetches)))


def _latest_fetch_checked(fetches: DataFrame, endpoint: str, at: dt.datetime | str | None) -> DataFrame:
    """The latest fetch of `endpoint` not after `at`; raises CatalogError when it is unusable."""
    candidates = fetches.where(F.col("endpoint") == endpoint)
    if at is not None:
        candidates = candidates.where(F.col("fetched_at") <= ntz_literal(as_datetime(at)))
    latest = _latest(candidates)
    verdict = audit_fetches(latest).select("fetch_id", "status", "parses", "object_count", "accepted").first()
    if verdict is None:
        raise CatalogError(f"no {endpoint} fetch at or before {at}")
    if not verdict["accepted"]:
        raise CatalogError(
            f"{endpoint} fetch {verdict['fetch_id']} rejected: status={verdict['status']}, "
            f"parses={verdict['parses']}, objects={verdict['object_count']}"
        )
    return latest.where(F.col("fetch_id") == F.lit(verdict["fetch_id"]))


def load_project_catalog(fetches: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Projects of the latest projects.json fetch not after `at`.

    Raises CatalogError if that fetch failed, does not parse, is an empty
    array, or has an object without one of the required keys.  JSON escapes
    are decoded, missing optional keys and JSON nulls become NULL and unknown
    keys are ignored.
    """
    fetch = _latest_fetch_checked(fetches, schemas.PROJECTS_ENDPOINT, at)
    return _explode_projects(fetch)


def load_language_models(fetches: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Language models of the latest language_models.json fetch not after `at`.

    Raises CatalogError if that fetch failed or is not an array of objects.
    An empty array gives no rows.
    """
    return _explode_models(_latest_fetch_checked(fetches, schemas.LANGUAGE_MODELS_ENDPOINT, at))


def load_catalog_file(spark, path: str, endpoint: str = schemas.PROJECTS_ENDPOINT) -> DataFrame:
    """Projects (or, with the language-model endpoint, models) from a saved JSON document.

    The document (a JSON array, possibly pretty-printed) is read whole and
    validated with the same rules as a fetch of `endpoint`: CatalogError for
    a non-array, for a projects document that is empty or has an object
    without a required key, or for a models document with a non-object.
    """
    text = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))
    doc = text.select(
        F.lit(0).cast("long").alias("fetch_id"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(200).alias("status"),
        "body",
    )
    verdict = audit_fetches(doc).agg(
        F.count(F.lit(1)).alias("documents"), F.bool_and("accepted").alias("accepted")).first()
    if not verdict["documents"] or not verdict["accepted"]:
        raise CatalogError(f"catalog document {path} rejected")
    if endpoint == schemas.LANGUAGE_MODELS_ENDPOINT:
        return _explode_models(doc)
    return _explode_projects(doc)


def _explode_models(fetch: DataFrame) -> DataFrame:
    models = fetch.select(F.explode(F.from_json("body", _LANGUAGE_MODELS)).alias("m"))
    return models.select(*[F.col(f"m.{f.name}").alias(f.name) for f in schemas.LANGUAGE_MODEL.fields])


def save_catalog_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the saved copy of a catalog table and return it.

    Call it with the result of a load function: a rejected fetch raises before
    anything is written, and a write that fails leaves the old copy in place.
    """
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def _accepted_projects(fetches: DataFrame) -> DataFrame:
    return _with_verdict(fetches).where((F.col("endpoint") == schemas.PROJECTS_ENDPOINT) & F.col("accepted"))


def merge_catalog_history(fetches: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Versioned project table with validity intervals from all accepted fetches.

    A version is a maximal run of consecutive accepted projects.json fetches in
    which the project is present with the same eleven attributes (NULL equals
    NULL).  valid_to is the fetched_at of the first accepted fetch after the
    run, NULL when the run reaches the latest accepted fetch.  Rejected
    fetches change nothing; a project that leaves and returns gets a new
    version.

    With `history`, the table that earlier fetches gave, `fetches` are later
    ones that continue it.
    """
    accepted = _accepted_projects(fetches)
    # Sequence numbers over fetch metadata only (one row per fetch, no bodies).
    seq = accepted.select(
        "fetch_id",
        "fetched_at",
        F.row_number().over(Window.orderBy("fetched_at", "fetch_id")).alias("seq"),
    )
    rows = _explode_projects(accepted.join(seq.select("fetch_id", "seq"), "fetch_id"), keep=("seq", "fetched_at"))
    if history is not None:  # open versions go on as if they came with a fetch before the first
        rows = rows.unionByName(history.where("is_current").select(
            F.lit(0).alias("seq"), F.col("valid_from").alias("fetched_at"), *schemas.PROJECT_COLUMNS))
    attrs = F.struct(*[F.col(c) for c in schemas.PROJECT_COLUMNS if c != "id"])
    by_project = Window.partitionBy("id").orderBy("seq")
    marked = rows.select(
        "id", "seq", "fetched_at", attrs.alias("attrs")
    ).select(
        "*",
        F.when(
            (F.lag("seq").over(by_project) == F.col("seq") - 1)
            & F.lag("attrs").over(by_project).eqNullSafe(F.col("attrs")),
            F.lit(0),
        ).otherwise(F.lit(1)).alias("starts"),
    )
    versioned = marked.select(
        "*", F.sum("starts").over(by_project.rowsBetween(Window.unboundedPreceding, 0)).alias("version")
    )
    runs = versioned.groupBy("id", "version").agg(
        F.min("fetched_at").alias("valid_from"),
        F.max("seq").alias("last_seq"),
        F.first("attrs").alias("attrs"),
    )
    following = seq.select((F.col("seq") - 1).alias("last_seq"), F.col("fetched_at").alias("valid_to"))
    merged = runs.join(following, "last_seq", "left")
    versions = merged.select(
        "id",
        *[F.col(f"attrs.{c}").alias(c) for c in schemas.PROJECT_COLUMNS if c != "id"],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return versions if history is None else versions.unionByName(history.where("not is_current").select(*versions.columns))


def update_catalog_history(fetches: DataFrame, path: str) -> DataFrame:
    """Apply the accepted fetches that the versioned table at `path` has not seen, and return the table.

    The table remembers the last fetch it took in, so fetches that are offered
    again, also late ones, change nothing.
    """
    table = VersionedTable(fetches.sparkSession, path)
    history = table.read() if table.current() is not None else None
    last = history.select("_fetched_at", "_fetch_id").first() if history is not None else None
    accepted = _accepted_projects(fetches)
    order = F.struct("fetched_at", "fetch_id")
    if last is not None:
        accepted = accepted.where(order > F.struct(ntz_literal(last["_fetched_at"]), F.lit(last["_fetch_id"]).cast("long")))
    newest = accepted.agg(F.max(order).alias("newest")).first()["newest"]
    if newest is not None:
        table.replace(merge_catalog_history(accepted.select(*fetches.columns), history).withColumns({
            "_fetched_at": ntz_literal(newest["fetched_at"]), "_fetch_id": F.lit(newest["fetch_id"]).cast("long")}))
    elif history is None:
        return merge_catalog_history(accepted.select(*fetches.columns))
    return table.read().drop("_fetched_at", "_fetch_id")
