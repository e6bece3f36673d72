"""Apply a mixed log of writes, registrations, updates and deletes to the catalog in ``request_id`` order.

A request depends on earlier ones only for whether its entry exists, which is determined by the most recent preceding
create or delete. Everything else is aggregated over the requests since the last delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from swellframe.catalog.changes import (
    NAME_FROM_ID,
    DEFAULT_FOOTPRINT,
    validate_registrations,
    last_non_null,
)
from swellframe.catalog.entries import (
    CATALOG_COLUMNS,
    VALID_DESCRIPTION_LENGTH,
    VALID_NAME_LENGTH,
)
from swellframe.functions.sql import first_failed_rule, literal
from swellframe.limits import CALLS_PER_BLOCK
from swellframe.model.datasource import NO_DRIVER
from swellframe.model.times import EPOCH
from swellframe.operators.aggregate import grouped
from swellframe.operators.columns import named
from swellframe.operators.joins import union_all
from swellframe.session import checkpoint_frame

_PLAIN_PROPERTIES = ("description", "tags", "tstart", "tend", "pforecast")
_PASSTHROUGH_COLUMNS = (
    "request_id",
    "submitted",
    "datasource_id",
    "verb",
    "name",
    "driver",
    *_PLAIN_PROPERTIES,
)


def validate_log(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate the requests that affect the catalog, returning ``geom`` in WGS84 and any rejection ``reason``."""
    with_first_time = requests.selectExpr(
        "*", "array_min(payload.time_utc) AS first_time"
    )
    upserts = validate_registrations(
        with_first_time, verbs=("write", "register")
    ).select(*_PASSTHROUGH_COLUMNS, "geom", "first_time", "reason")
    length_error = first_failed_rule(
        [
            ("name_too_long", VALID_NAME_LENGTH),
            ("description_too_long", VALID_DESCRIPTION_LENGTH),
        ]
    )
    updates_and_deletes = requests.where("verb IN ('update', 'delete')").selectExpr(
        *_PASSTHROUGH_COLUMNS, f"IF(verb = 'update', {length_error}, NULL) AS reason"
    )
    exists_after = "CASE WHEN verb = 'delete' THEN FALSE WHEN verb != 'update' AND reason IS NULL THEN TRUE END"
    block = f"request_id DIV {CALLS_PER_BLOCK.of(requests)}"
    events = union_all([upserts, updates_and_deletes]).selectExpr(
        "*", f"{exists_after} AS _after", f"{block} AS _block"
    )
    events = checkpoint_frame(events)

    # To limit skew from hot entries, window within blocks of request ids and scan only the block summaries sequentially.
    def get_previous_state(partition_by: str, order_by: str) -> str:
        window = f"PARTITION BY {partition_by} ORDER BY {order_by} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last(_after, TRUE) OVER ({window})"

    blocks = grouped(
        events, ["datasource_id", "_block"], {"_after": last_non_null("_after")}
    )
    blocks = blocks.join(
        catalog.selectExpr("datasource_id", "TRUE AS _known"), "datasource_id", "left"
    ).selectExpr(
        "datasource_id",
        "_block",
        f"coalesce({get_previous_state('datasource_id', '_block')}, _known, FALSE) AS _at_start",
    )
    exists = f"coalesce({get_previous_state('datasource_id, _block', 'request_id')}, _at_start)"
    reason = f"IF(verb IN ('update', 'delete') AND NOT {exists}, 'unknown_id', reason) AS reason"
    return events.join(blocks, ["datasource_id", "_block"]).selectExpr(
        *_PASSTHROUGH_COLUMNS, "geom", "first_time", reason
    )


def apply_log(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply the requests accepted by `validate_log` and return the catalog with each entry's ``last_request_id``.

    Requests overwrite the properties they specify, but only an update can set an empty name, and the driver is
    immutable. A write sets a missing start time to its first reading. A deleted and recreated entry inherits nothing.
    """
    deletes = grouped(
        accepted.where("verb = 'delete'"),
        ["datasource_id"],
        {"_deleted": "max(request_id)"},
    )
    effective = accepted.join(deletes, "datasource_id", "left").where(
        "_deleted IS NULL OR request_id > _deleted"
    )
    aggs = {name: last_non_null(name) for name in (*_PLAIN_PROPERTIES, "geom")} | {
        "name": last_non_null("IF(verb = 'update', name, nullif(name, ''))"),
        "driver": "min_by(driver, request_id)",
        "created": "min_by(submitted, request_id)",
        "modified": "max_by(submitted, request_id)",
        "last_request_id": "max(request_id)",
        "first_time": f"min_by(coalesce(first_time, {literal(EPOCH)}), IF(verb = 'write', request_id, NULL))",
    }
    changes = grouped(
        effective, ["datasource_id"], {f"new_{name}": sql for name, sql in aggs.items()}
    )
    last_id_expr = (
        "last_request_id"
        if "last_request_id" in catalog.columns
        else "bigint(NULL) AS last_request_id"
    )
    retained = catalog.join(deletes, "datasource_id", "left_anti")
    retained = retained.selectExpr(*CATALOG_COLUMNS, last_id_expr, "TRUE AS _known")

    columns = {
        name: f"coalesce(new_{name}, {name})" if name in aggs else name
        for name in retained.columns[:-1]
    } | {
        "name": f"coalesce(new_name, IF(_known, name, {NAME_FROM_ID}))",
        "geom": f"coalesce(new_geom, IF(_known, geom, {DEFAULT_FOOTPRINT}))",
        "tags": "coalesce(new_tags, IF(_known, tags, array()))",
        "tstart": "coalesce(new_tstart, tstart, new_first_time)",
        "driver": f"IF(_known, driver, coalesce(new_driver, '{NO_DRIVER}'))",
        "created": "IF(_known, created, new_created)",
    }
    return retained.join(changes, "datasource_id", "full").selectExpr(*named(columns))
