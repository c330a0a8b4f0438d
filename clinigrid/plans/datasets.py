"""The nine flat-sheet conform jobs.

Each job is ``DataFrame -> DataFrame`` over a raw sheet whose columns carry their plain
header names (see :func:`clinigrid.sources.read_raw_sheet`). Event jobs share one shape,
``FECHA, TIPO, REPORTE, DOCUMENTO, SERIE, id_unico``, and differ only by an
:class:`EventSpec`. None of them shuffles: they are filters, projections and one explode.
Dates are parsed once per raw row, before serials fan out.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.functions.codes import coerce_year, date_text, event_key, map_category, work_order_report
from clinigrid.functions.dates import with_standard_date
from clinigrid.functions.serials import split_serials
from clinigrid.functions.text import normalize_text
from clinigrid.operators.conform import col_or_null, has, q, require_columns, select_present

EVENT_COLUMNS = ["FECHA", "TIPO", "REPORTE", "DOCUMENTO", "SERIE", "id_unico"]


@dataclass(frozen=True)
class EventSpec:
    """How one raw sheet maps onto the event-log shape."""

    dataset: str
    serial_col: str
    date_col: str
    document_col: str
    tipo: str
    report: Callable[[DataFrame], Column]
    split: bool = True


def _report_from(name: str) -> Callable[[DataFrame], Column]:
    return lambda df: col_or_null(df, name)


def _work_order_report(df: DataFrame) -> Column:
    return work_order_report(col_or_null(df, "OBS_CLINICA"), col_or_null(df, "OBS_EEMM"))


HANDOVER = EventSpec("ae", "SERIE", "FECHA", "N", "ENTREGA", _report_from("OBSERVACION"))
LOAN = EventSpec("ap", "SN_EQUIPO_EN_PRESTAMO", "FECHA", "N_AP", "PRESTAMO", _report_from("UNIDAD_QUE_ENTREGA"))
DISPATCH = EventSpec("cs", "SERIE", "FECHA", "N", "SALIDA A SERVICIO TECNICO", _report_from("OBSERVACION"))
WORK_ORDER = EventSpec("ot2025", "IDENTIFICACION_DEL_EQUIPO", "FECHA_CIERRE", "OT", "ORDEN DE TRABAJO",
                       _work_order_report)

EVENT_SPECS = {s.dataset: s for s in (HANDOVER, LOAN, DISPATCH, WORK_ORDER)}


def _dated(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``FECHA`` parsed once per row and keep dated rows."""
    return with_standard_date(df, q(date_col), "FECHA", dated_only=True)


def conform_events(raw: DataFrame, spec: EventSpec) -> DataFrame:
    """Raw event sheet -> one dated, keyed event per listed serial."""
    require_columns(raw, spec.dataset, [spec.serial_col, spec.date_col])
    base = raw.filter(q(spec.serial_col).isNotNull()).select(
        q(spec.serial_col).alias("_serial_cell"),
        q(spec.date_col).alias("_date"),
        col_or_null(raw, spec.document_col).alias("DOCUMENTO"),
        spec.report(raw).alias("REPORTE"),
    )
    dated = _dated(base, "_date")
    parts = split_serials(normalize_text("_serial_cell"))
    exploded = dated.select(
        "FECHA", "REPORTE", "DOCUMENTO", F.explode_outer(parts).alias("_part"),
    )
    tipo = F.lit(spec.tipo)
    serie = normalize_text("_part")
    return exploded.select(
        "FECHA",
        tipo.alias("TIPO"),
        "REPORTE",
        "DOCUMENTO",
        serie.alias("SERIE"),
        event_key(F.col("FECHA"), serie, F.col("DOCUMENTO"), tipo).alias("id_unico"),
    )


def handover_events(raw: DataFrame) -> DataFrame:
    """Handover sheet (AE) -> one ``ENTREGA`` event per handed-over serial."""
    return conform_events(raw, HANDOVER)


def loan_events(raw: DataFrame) -> DataFrame:
    """Loan sheet (AP) -> one ``PRESTAMO`` event per lent serial."""
    return conform_events(raw, LOAN)


def service_dispatch_events(raw: DataFrame) -> DataFrame:
    """Technical-service dispatch sheet (CS) -> one event per dispatched serial."""
    return conform_events(raw, DISPATCH)


def work_order_events(raw: DataFrame) -> DataFrame:
    """Work-order sheet (OT) -> one event per identified serial of each closed order."""
    return conform_events(raw, WORK_ORDER)


def high_index_history(raw: DataFrame) -> DataFrame:
    """High-index maintenance history sheet -> event-log shape, one event per row.

    No serial split. ``REPORTE`` is ``ACTIVIDAD`` when that column exists, else the raw
    ``REPORTE``, else ``''``; ``TIPO`` and ``DOCUMENTO`` pass through (``''`` if absent).
    """
    require_columns(raw, "hdv_im", ["FECHA"])
    if has(raw, "ACTIVIDAD"):
        report = q("ACTIVIDAD")
    elif has(raw, "REPORTE"):
        report = q("REPORTE")
    else:
        report = F.lit("")
    base = raw.select(
        q("FECHA").alias("_date"),
        (q("TIPO") if has(raw, "TIPO") else F.lit("")).alias("TIPO"),
        report.alias("REPORTE"),
        (q("DOCUMENTO") if has(raw, "DOCUMENTO") else F.lit("")).alias("DOCUMENTO"),
        normalize_text(col_or_null(raw, "SERIE")).alias("SERIE"),
    )
    dated = _dated(base, "_date")
    return dated.select(
        "FECHA", "TIPO", "REPORTE", "DOCUMENTO", "SERIE",
        event_key(F.col("FECHA"), F.col("SERIE"), F.col("DOCUMENTO"), F.col("TIPO")).alias("id_unico"),
    )


PLAN_COLUMNS = [
    "SERIE", "NIC", "CATEGORIA", "SERVICIO", "FRECUENCIA",
    "MANTENIMIENTO_INTERNO_O_MANTENIMIENTO_EXTERNO_O_CONTRATO", "PROVEEDOR", "FP", "ESTADO",
]
_PLAN_TEXT = ["SERIE", "NIC", "SERVICIO", "FRECUENCIA",
              "MANTENIMIENTO_INTERNO_O_MANTENIMIENTO_EXTERNO_O_CONTRATO", "PROVEEDOR", "FP", "ESTADO"]
HIGH_INDEX_CATEGORY = "Equipo con índice de mantenimiento mayor a 12"


def _plan(df: DataFrame, category: Column | None) -> DataFrame:
    cols = []
    for name in PLAN_COLUMNS:
        if name == "CATEGORIA":
            if category is not None:
                cols.append(category.alias("CATEGORIA"))
        elif has(df, name):
            cols.append(normalize_text(q(name)).alias(name) if name in _PLAN_TEXT else q(name))
    out = df.select(*cols)
    return out.withColumn("id_unico", F.col("SERIE"))


def maintenance_plan(raw: DataFrame) -> DataFrame:
    """Preventive-maintenance plan: labelled category, normalised text, keyed by serial."""
    require_columns(raw, "pmp2025", ["CATEGORIA", "SERIE"])
    df = raw.withColumnRenamed("SITUACION_LPF", "ESTADO") if has(raw, "SITUACION_LPF") else raw
    return _plan(df, map_category(q("CATEGORIA")))


def high_index_plan(raw: DataFrame) -> DataFrame:
    """Plan of devices with maintenance index above 12, in the plan's shape."""
    require_columns(raw, "pmp_im", ["SERIE"])
    return _plan(raw, F.lit(HIGH_INDEX_CATEGORY))


INVENTORY_COLUMNS = [
    "SERIE", "NOMBRE_EQUIPO", "N_INVENTARIO", "MODELO", "MARCA", "ANIO_DE_ADQUISICION",
    "GESTION_AMBIENTAL", "FECHA", "RECINTO_SECTOR", "RECINTO", "RESPONSABLE_CATASTRO",
]


def equipment_inventory(raw: DataFrame) -> DataFrame:
    """Inventory survey: normalised serial, whole acquisition year, parsed date (undated rows kept)."""
    require_columns(raw, "catastro", ["SERIE"])
    if has(raw, "FECHA"):
        raw = with_standard_date(raw, q("FECHA"), "_fecha")
    cols = []
    for name in INVENTORY_COLUMNS:
        if not has(raw, name):
            continue
        if name == "SERIE":
            cols.append(normalize_text(q(name)).alias(name))
        elif name == "ANIO_DE_ADQUISICION":
            cols.append(coerce_year(q(name)).alias(name))
        elif name == "FECHA":
            cols.append(F.col("_fecha").alias(name))
        elif name == "NOMBRE_EQUIPO":
            cols.append(q(name).alias("EQUIPO"))
        else:
            cols.append(q(name))
    return raw.select(*cols).withColumn("id_unico", F.col("SERIE"))


RISK_COLUMNS = ["CRITICIDAD", "DOCUMENTO", "REPORTE", "FECHA", "SERIE", "ESTADO", "OBSERVACIONES"]


def risk_register(raw: DataFrame) -> DataFrame:
    """Failure-mode risk sheet -> dated register keyed by ``<SERIE>_<yyyy-MM-dd>``.

    Headers are matched upper-cased (the first of colliding spellings wins); rows
    without a parseable date are dropped.
    """
    upper: dict[str, str] = {}
    for c in raw.columns:
        upper.setdefault(c.upper(), c)
    require_columns(raw.select(*[q(v).alias(k) for k, v in upper.items()]), "amfe", ["FECHA"])
    base = raw.select(
        *[q(upper[n]).alias(n) for n in RISK_COLUMNS if n in upper and n not in ("FECHA", "SERIE")],
        normalize_text(q(upper["SERIE"]) if "SERIE" in upper else F.lit(None).cast("string")).alias("SERIE"),
        q(upper["FECHA"]).alias("_date"),
    )
    dated = _dated(base, "_date")
    out = select_present(dated, RISK_COLUMNS)
    return out.withColumn("id_unico", F.concat(F.col("SERIE"), F.lit("_"), date_text("FECHA")))


# Dataset name -> (raw table name, conform job). The order is the catalogue's.
DATASET_JOBS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "pmp2025": ("plan_sheet", maintenance_plan),
    "pmp_im": ("high_index_plan_sheet", high_index_plan),
    "ae": ("handover_sheet", handover_events),
    "ap": ("loan_sheet", loan_events),
    "cs": ("dispatch_sheet", service_dispatch_events),
    "catastro": ("inventory_sheet", equipment_inventory),
    "ot2025": ("work_order_sheet", work_order_events),
    "hdv_im": ("history_sheet", high_index_history),
    "amfe": ("risk_sheet", risk_register),
}

EVENT_DATASETS = ["ae", "ap", "cs", "ot2025", "hdv_im"]
