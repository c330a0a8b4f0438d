"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the raw tables as views under their own names. The SQL is an
independent formulation of the same rules (regular expressions per date layout,
list lambdas for serial splitting), kept beside the library so tests can compare the
Spark jobs with it. The small builders below only assemble SQL text.
"""

from __future__ import annotations

from clinigrid.functions.text import NA_TOKENS

# White space as Python's str.strip() sees it, as an RE2 character class body.
_WS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\pZ"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def na(x: str) -> str:
    """Null when the value equals a not-available token."""
    tokens = ", ".join(_lit(t) for t in NA_TOKENS)
    return f"(CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def norm(x: str) -> str:
    return "upper(" + strip(f"coalesce({x}, 'nan')") + ")"


def key(x: str) -> str:
    return "upper(replace(" + strip(f"coalesce({x}, '')") + ", ' ', ''))"


def split_serials(x: str) -> str:
    words = f"string_split({x}, ' ')"
    per_word = (
        "lambda w: CASE WHEN contains(w, ':') THEN string_split(w, ':') "
        "WHEN contains(w, '//') THEN string_split(w, '//') "
        "WHEN contains(w, '/') THEN string_split(w, '/') ELSE [w] END"
    )
    cleaned = f"list_transform(flatten(list_transform({words}, {per_word})), lambda p: regexp_replace({strip('p')}, '\\.$', ''))"
    return f"(CASE WHEN {x} IS NULL THEN []::VARCHAR[] ELSE list_filter({cleaned}, lambda p: p <> '') END)"


_TIME = f"^(.*?)[{_WS}]+([0-9]{{1,2}}):([0-9]{{2}})(?::([0-9]{{2}}))?$"
_LAYOUTS = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "ymd"),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "dmy"),
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "dmy"),
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "ymd"),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "mdy"),
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", "mdy"),
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "ymd"),
    (r"^([0-9]{2})([0-9]{2})([0-9]{4})$", "dmy"),
]
_FALLBACK = f"^[{_WS}]*([0-9]{{1,2}})[-/{_WS}]+([0-9]{{1,2}})[-/{_WS}]+([0-9]{{2}}|[0-9]{{4}})[{_WS}]*$"


def _make(y: str, m: str, d: str) -> str:
    return f"(CASE WHEN {y} BETWEEN 1677 AND 2262 THEN try(make_timestamp({y}, {m}, {d}, _hh, _mi, _ss)) END)"


def date_ctes(source: str, raw: str, out: str, prefix: str = "dt", rule: str | None = None) -> tuple[str, str]:
    """CTEs adding ``out`` = parsed date of column ``raw`` of CTE ``source``.

    With ``rule``, also adds that column (the deciding rule's name) and ``with_time``.
    Returns (cte text, name of the last CTE).
    """
    g = lambda rx, i, src="_c": f"CAST(regexp_extract({src}, '{rx}', {i}) AS INTEGER)"
    cands = []
    for rx, order in _LAYOUTS:
        parts = {k: g(rx, i + 1) for i, k in enumerate(order)}
        cands.append(f"CASE WHEN regexp_matches(_c, '{rx}') THEN {_make(parts['y'], parts['m'], parts['d'])} END")
    a, b = g(_FALLBACK, 1), g(_FALLBACK, 2)
    y_txt = f"regexp_extract(_c, '{_FALLBACK}', 3)"
    year = (f"(CASE WHEN length({y_txt}) = 4 THEN CAST({y_txt} AS INTEGER) "
            f"WHEN CAST({y_txt} AS INTEGER) <= 76 THEN 2000 + CAST({y_txt} AS INTEGER) "
            f"ELSE 1900 + CAST({y_txt} AS INTEGER) END)")
    cands.append(f"CASE WHEN regexp_matches(_c, '{_FALLBACK}') THEN {_make(year, b, a)} END")
    cands.append(f"CASE WHEN regexp_matches(_c, '{_FALLBACK}') THEN {_make(year, a, b)} END")
    names = ["yyyy-M-d", "d/M/yyyy", "d-M-yyyy", "yyyy/M/d", "M/d/yyyy", "M-d-yyyy", "yyyyMMdd", "ddMMyyyy",
             "fallback_dmy", "fallback_mdy"]
    rule_sql = ""
    if rule:
        whens = " ".join(f"WHEN ({c}) IS NOT NULL THEN '{n}'" for n, c in zip(names, cands))
        rule_sql = (f", CASE WHEN _t IS NULL OR _t = '' THEN 'null_input' {whens} ELSE 'unparsed' END AS {rule}, "
                    f"CASE WHEN _t IS NULL OR _t = '' THEN false ELSE _ht END AS with_time")
    ctes = f"""
{prefix}1 AS (SELECT *, {strip(raw)} AS _t FROM {source}),
{prefix}2 AS (SELECT *, coalesce(regexp_matches(_t, '{_TIME}'), false) AS _ht FROM {prefix}1),
{prefix}3 AS (SELECT *,
    CASE WHEN _ht THEN regexp_extract(_t, '{_TIME}', 1) ELSE _t END AS _dp,
    CASE WHEN _ht THEN CAST(regexp_extract(_t, '{_TIME}', 2) AS INTEGER) ELSE 0 END AS _hh,
    CASE WHEN _ht THEN CAST(regexp_extract(_t, '{_TIME}', 3) AS INTEGER) ELSE 0 END AS _mi,
    CASE WHEN _ht AND regexp_extract(_t, '{_TIME}', 4) <> '' THEN CAST(regexp_extract(_t, '{_TIME}', 4) AS INTEGER)
         ELSE 0 END AS _ss
  FROM {prefix}2),
{prefix}4 AS (SELECT *, regexp_replace(_dp, '[^0-9/\\-{_WS}]', '', 'g') AS _c FROM {prefix}3),
{prefix}5 AS (SELECT * EXCLUDE (_t, _ht, _dp, _hh, _mi, _ss, _c),
    CASE WHEN _t IS NULL OR _t = '' THEN NULL ELSE CAST(coalesce({', '.join(cands)}) AS TIMESTAMP) END AS {out}
    {rule_sql}
  FROM {prefix}4)"""
    return ctes, f"{prefix}5"


def _event_sql(table: str, serial: str, date: str, document: str, report: str, tipo: str) -> str:
    ctes, last = date_ctes("src", "_raw_date", "FECHA")
    return f"""
WITH src AS (
  SELECT {na(serial)} AS _sc, {na(date)} AS _raw_date, {na(document)} AS DOCUMENTO, {report} AS REPORTE
  FROM {table}
), {ctes},
kept AS (SELECT *, {split_serials(norm('_sc'))} AS _s FROM {last} WHERE _sc IS NOT NULL AND FECHA IS NOT NULL),
ex AS (SELECT FECHA, REPORTE, DOCUMENTO, unnest(CASE WHEN len(_s) = 0 THEN [NULL::VARCHAR] ELSE _s END) AS _p
       FROM kept)
SELECT FECHA, {_lit(tipo)} AS TIPO, REPORTE, DOCUMENTO, {norm('_p')} AS SERIE,
       strftime(FECHA, '%Y-%m-%d') || '_' || {norm('_p')} || '_' || {norm('DOCUMENTO')} || '_' || {_lit(tipo)}
         AS id_unico
FROM ex"""


# Loan events: one dated, keyed event per lent serial.
LOAN_EVENTS_SQL = _event_sql("loan_sheet", "SN_EQUIPO_EN_PRESTAMO", "FECHA", "N_AP", na("UNIDAD_QUE_ENTREGA"),
                             "PRESTAMO")
# Handover events.
HANDOVER_EVENTS_SQL = _event_sql("handover_sheet", "SERIE", "FECHA", "N", na("OBSERVACION"), "ENTREGA")
# Technical-service dispatch events.
SERVICE_DISPATCH_EVENTS_SQL = _event_sql("dispatch_sheet", "SERIE", "FECHA", "N", na("OBSERVACION"),
                                         "SALIDA A SERVICIO TECNICO")
# Work-order events: closed orders only, report from problem and work done.
WORK_ORDER_EVENTS_SQL = _event_sql(
    "work_order_sheet", "IDENTIFICACION_DEL_EQUIPO", "FECHA_CIERRE", "OT",
    f"'Problema: ' || coalesce({na('OBS_CLINICA')}, '') || ' // Trabajo realizado: ' || coalesce({na('OBS_EEMM')}, '')",
    "ORDEN DE TRABAJO")


def _high_index_history_sql() -> str:
    ctes, last = date_ctes("src", "_raw_date", "FECHA")
    return f"""
WITH src AS (
  SELECT {na('FECHA')} AS _raw_date, {na('TIPO')} AS TIPO, {na('ACTIVIDAD')} AS REPORTE,
         {na('DOCUMENTO')} AS DOCUMENTO, {norm(na('SERIE'))} AS SERIE
  FROM history_sheet
), {ctes}
SELECT FECHA, TIPO, REPORTE, DOCUMENTO, SERIE,
       strftime(FECHA, '%Y-%m-%d') || '_' || SERIE || '_' || {norm('DOCUMENTO')} || '_' || TIPO AS id_unico
FROM {last} WHERE FECHA IS NOT NULL"""


# High-index history in the event-log shape.
HIGH_INDEX_HISTORY_SQL = _high_index_history_sql()


def _risk_register_sql() -> str:
    ctes, last = date_ctes("src", "_raw_date", "FECHA")
    return f"""
WITH src AS (
  SELECT {na('CRITICIDAD')} AS CRITICIDAD, {na('DOCUMENTO')} AS DOCUMENTO, {na('REPORTE')} AS REPORTE,
         {na('FECHA')} AS _raw_date, {norm(na('SERIE'))} AS SERIE, {na('ESTADO')} AS ESTADO,
         {na('OBSERVACIONES')} AS OBSERVACIONES
  FROM risk_sheet
), {ctes}
SELECT CRITICIDAD, DOCUMENTO, REPORTE, FECHA, SERIE, ESTADO, OBSERVACIONES,
       SERIE || '_' || strftime(FECHA, '%Y-%m-%d') AS id_unico
FROM {last} WHERE FECHA IS NOT NULL"""


# Risk register keyed by serial and date.
RISK_REGISTER_SQL = _risk_register_sql()


def _standardize_dates_sql() -> str:
    ctes, last = date_ctes("src", "raw", "fecha")
    return f"WITH src AS (SELECT {na('FECHA')} AS raw FROM history_sheet), {ctes} SELECT raw, fecha FROM {last}"


# Parsed high-index history dates.
STANDARDIZE_DATES_SQL = _standardize_dates_sql()

# Loan-sheet serial cells split into serials.
SPLIT_SERIALS_SQL = (f"SELECT {na('SN_EQUIPO_EN_PRESTAMO')} AS raw, {split_serials(na('SN_EQUIPO_EN_PRESTAMO'))} "
                     f"AS serials FROM loan_sheet")

# Inventory serials in comparison form.
NORMALIZE_TEXT_SQL = f"SELECT {na('SERIE')} AS raw, {norm(na('SERIE'))} AS norm FROM inventory_sheet"

# Sheet names and their join keys.
STANDARDIZE_KEYS_SQL = f"SELECT DISTINCT sheet AS name, {key('sheet')} AS key FROM sheet_rows"

# Plan category labels.
MAP_CATEGORY_SQL = (
    f"SELECT {na('CATEGORIA')} AS raw, CASE {na('CATEGORIA')} WHEN 'EC' THEN 'Equipo crítico' "
    f"WHEN 'ER' THEN 'Equipo relevante' ELSE 'NO_DEFINIDO' END AS CATEGORIA FROM plan_sheet"
)

# Acquisition years as whole numbers.
COERCE_YEAR_SQL = f"""
WITH src AS (SELECT {na('ANIO_DE_ADQUISICION')} AS raw FROM inventory_sheet),
t AS (SELECT raw, {strip('raw')} AS s FROM src),
d AS (SELECT raw, CASE WHEN regexp_matches(s, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(s AS DOUBLE) END AS v
      FROM t)
SELECT raw, CASE WHEN v = floor(v) THEN CAST(v AS BIGINT) END AS year FROM d"""

# Work-order report text.
WORK_ORDER_REPORT_SQL = (
    f"SELECT {na('OT')} AS OT, 'Problema: ' || coalesce({na('OBS_CLINICA')}, '') || ' // Trabajo realizado: ' "
    f"|| coalesce({na('OBS_EEMM')}, '') AS REPORTE FROM work_order_sheet"
)


def _event_key_sql() -> str:
    ctes, last = date_ctes("src", "_raw_date", "FECHA")
    return f"""
WITH src AS (SELECT {na('FECHA')} AS _raw_date, {na('SERIE')} AS SERIE, {na('DOCUMENTO')} AS DOCUMENTO,
                    {na('TIPO')} AS TIPO FROM history_sheet), {ctes}
SELECT FECHA, SERIE, DOCUMENTO, TIPO,
       strftime(FECHA, '%Y-%m-%d') || '_' || SERIE || '_' || {norm('DOCUMENTO')} || '_' || TIPO AS id_unico
FROM {last} WHERE FECHA IS NOT NULL"""


# Record keys of dated high-index history rows.
EVENT_KEY_SQL = _event_key_sql()

# Dispatch rows fanned out per serial.
EXPLODE_SERIALS_SQL = f"""
WITH src AS (SELECT {na('N')} AS N, {na('FECHA')} AS FECHA, {na('EQUIPO')} AS EQUIPO, {na('EMPRESA')} AS EMPRESA,
                    {na('SERIE')} AS _sc FROM dispatch_sheet),
s AS (SELECT *, {split_serials(norm('_sc'))} AS _s FROM src WHERE _sc IS NOT NULL),
ex AS (SELECT N, FECHA, EQUIPO, EMPRESA, unnest(CASE WHEN len(_s) = 0 THEN [NULL::VARCHAR] ELSE _s END) AS _p FROM s)
SELECT N, FECHA, EQUIPO, EMPRESA, {norm('_p')} AS SERIE FROM ex"""

# Loan events per year.
LOAN_EVENTS_BY_YEAR_SQL = f"""
SELECT CAST(year(FECHA) AS INTEGER) AS year, count(*) AS n, count(DISTINCT DOCUMENTO) AS n_documents
FROM ({LOAN_EVENTS_SQL}) GROUP BY 1"""

# Ten most lent serials.
TOP_LENT_DEVICES_SQL = f"""
WITH c AS (SELECT SERIE, count(*) AS n, count(DISTINCT DOCUMENTO) AS n_documents
           FROM ({LOAN_EVENTS_SQL}) WHERE SERIE <> 'NAN' GROUP BY SERIE)
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(SERIE)) AS INTEGER) AS rank, SERIE, n, n_documents
FROM c ORDER BY rank LIMIT 10"""

# Loans between units.
UNIT_LOAN_FLOWS_SQL = f"""
WITH l AS (SELECT {norm('REPORTE')} AS t, SERIE FROM ({LOAN_EVENTS_SQL})),
p AS (SELECT *, strpos(t, ' A ') AS a_pos FROM l)
SELECT CASE WHEN a_pos > 0 THEN {strip('substr(t, 1, a_pos - 1)')} ELSE t END AS from_unit,
       CASE WHEN a_pos > 0 THEN {strip('substr(t, a_pos + 3)')} END AS to_unit,
       count(*) AS n, count(DISTINCT CASE WHEN SERIE <> 'NAN' THEN SERIE END) AS serials
FROM p GROUP BY 1, 2"""


def _open_work_orders_sql() -> str:
    c1, l1 = date_ctes("src", "_close", "_closed", "ca")
    c2, l2 = date_ctes(l1, "_open", "_opened", "ob")
    return f"""
WITH src AS (SELECT {na('OT')} AS OT, {na('FECHA_CIERRE')} AS _close, {na('FECHA_APERTURA')} AS _open
             FROM work_order_sheet), {c1}, {c2}
SELECT OT, min(_opened) AS opened, count(*) AS n_rows
FROM {l2} WHERE OT IS NOT NULL GROUP BY OT HAVING bool_and(_closed IS NULL)"""


# Work orders still open.
OPEN_WORK_ORDERS_SQL = _open_work_orders_sql()


def _conform_rejects_sql() -> str:
    parts = []
    specs = [("ae", "handover_sheet", "SERIE", "FECHA", True), ("ap", "loan_sheet", "SN_EQUIPO_EN_PRESTAMO", "FECHA", True),
             ("cs", "dispatch_sheet", "SERIE", "FECHA", True),
             ("ot2025", "work_order_sheet", "IDENTIFICACION_DEL_EQUIPO", "FECHA_CIERRE", True),
             ("hdv_im", "history_sheet", "SERIE", "FECHA", False)]
    for i, (name, table, serial, date, checks_serial) in enumerate(specs):
        ctes, last = date_ctes(f"s{i}", "_d", "_f", f"r{i}_")
        serial_rule = "WHEN raw_serial IS NULL THEN 'null_serial' " if checks_serial else ""
        parts.append((f"s{i} AS (SELECT {na(serial)} AS raw_serial, {na(date)} AS raw_date, {na(date)} AS _d "
                      f"FROM {table}), {ctes}",
                      f"SELECT '{name}' AS dataset, CASE {serial_rule}WHEN _f IS NULL THEN 'bad_date' END AS reason, "
                      f"raw_serial, raw_date FROM {last}"))
    withs = ",\n".join(p[0] for p in parts)
    unions = "\nUNION ALL\n".join(p[1] for p in parts)
    return f"WITH {withs}\nSELECT * FROM ({unions}) WHERE reason IS NOT NULL"


# Raw event rows dropped by the conform jobs, with the reason.
CONFORM_REJECTS_SQL = _conform_rejects_sql()

REFERENCE_SQL: dict[str, str] = {
    "loan_events": LOAN_EVENTS_SQL,
    "handover_events": HANDOVER_EVENTS_SQL,
    "service_dispatch_events": SERVICE_DISPATCH_EVENTS_SQL,
    "work_order_events": WORK_ORDER_EVENTS_SQL,
    "high_index_history": HIGH_INDEX_HISTORY_SQL,
    "risk_register": RISK_REGISTER_SQL,
    "standardize_dates": STANDARDIZE_DATES_SQL,
    "split_serials": SPLIT_SERIALS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "standardize_keys": STANDARDIZE_KEYS_SQL,
    "map_category": MAP_CATEGORY_SQL,
    "coerce_year": COERCE_YEAR_SQL,
    "work_order_report": WORK_ORDER_REPORT_SQL,
    "event_key": EVENT_KEY_SQL,
    "explode_serials": EXPLODE_SERIALS_SQL,
    "loan_events_by_year": LOAN_EVENTS_BY_YEAR_SQL,
    "top_lent_devices": TOP_LENT_DEVICES_SQL,
    "unit_loan_flows": UNIT_LOAN_FLOWS_SQL,
    "open_work_orders": OPEN_WORK_ORDERS_SQL,
    "conform_rejects": CONFORM_REJECTS_SQL,
}


# ---- device-history workbooks ----------------------------------------------------------

def _na_cells(cells: str) -> str:
    return f"list_transform({cells}, lambda c: {na('c')})"


def _labels(cells: str) -> str:
    return f"list_transform({cells}, lambda c: {norm('c')})"


def _pos0(lst: str, value: str) -> str:
    """0-based position of the first element equal to ``value``, -1 when absent."""
    return f"(coalesce(list_position({lst}, {value}), 0) - 1)"


def _workbook_ctes() -> str:
    tokens_any = lambda cells, words: " OR ".join(
        f"len(list_filter({cells}, lambda c: contains(upper(coalesce(c, '')), '{w}'))) > 0" for w in words)
    date_ctes_sql, date_last = date_ctes("ded", "fecha_raw", "FECHA", "hd")
    return f"""
g AS (SELECT workbook, sheet, sheet_idx, row_idx, {_na_cells('cells')} AS cells FROM sheet_rows),
flags AS (SELECT workbook, sheet_idx, bool_and(row_idx < 2 OR cells[1] IS NULL) AS blank FROM g GROUP BY ALL),
mf AS (SELECT g.workbook, g.sheet_idx, g.row_idx, CASE WHEN blank THEN g.cells[2:] ELSE g.cells END AS cells
       FROM g JOIN flags USING (workbook, sheet_idx)),
cand AS (SELECT workbook, sheet_idx, row_idx AS header_row, cells AS header_cells,
                list_position(cells, 'FECHA') AS fp1
         FROM mf
         WHERE row_idx BETWEEN 7 AND 12 AND ({tokens_any('cells', ['FECHA'])})
           AND ({tokens_any('cells', ['MC', 'MP'])}) AND list_position(cells, 'FECHA') IS NOT NULL),
cand_ok AS (SELECT c.* FROM cand c
            WHERE EXISTS (SELECT 1 FROM mf m WHERE m.workbook = c.workbook AND m.sheet_idx = c.sheet_idx
                          AND m.row_idx > c.header_row AND m.cells[c.fp1] IS NOT NULL)),
hdr AS (SELECT workbook, sheet_idx, min(header_row) AS header_row FROM cand_ok GROUP BY ALL),
lay0 AS (SELECT h.workbook, h.sheet_idx, h.header_row, c.fp1, {_labels('c.header_cells')} AS labels
         FROM hdr h JOIN cand_ok c ON c.workbook = h.workbook AND c.sheet_idx = h.sheet_idx
                                   AND c.header_row = h.header_row),
lay1 AS (SELECT *, list_filter(labels, lambda x, i: list_position(labels, x) = i) AS kept FROM lay0),
lay AS (SELECT *, coalesce(list_filter(kept, lambda l: contains(l, 'DOCUMENTO') OR contains(l, 'LINK'))[1], kept[2])
                    AS doc_label FROM lay1),
rowsx AS (SELECT m.workbook, m.sheet_idx, m.row_idx, m.cells, l.* EXCLUDE (workbook, sheet_idx)
          FROM mf m JOIN lay l USING (workbook, sheet_idx)
          WHERE m.row_idx > l.header_row AND m.cells[l.fp1] IS NOT NULL),
log0 AS (SELECT workbook, sheet_idx, row_idx, cells[fp1] AS fecha_raw,
                CASE WHEN list_position(labels, 'MC') IS NULL THEN ''
                     ELSE {norm("cells[list_position(labels, 'MC')]")} END AS mc,
                CASE WHEN list_position(labels, 'MP') IS NULL THEN ''
                     ELSE {norm("cells[list_position(labels, 'MP')]")} END AS mp,
                CASE WHEN list_position(labels, 'ACTIVIDAD') IS NULL THEN ''
                     ELSE coalesce(cells[list_position(labels, 'ACTIVIDAD')], 'nan') END AS act,
                list_position(labels, 'OBS') IS NOT NULL AS has_obs,
                coalesce(cells[list_position(labels, 'OBS')], 'nan') AS obs,
                CASE WHEN doc_label IS NULL THEN '' ELSE coalesce(cells[list_position(labels, doc_label)], 'nan') END
                  AS DOCUMENTO
         FROM rowsx),
log AS (SELECT workbook, sheet_idx, row_idx, fecha_raw,
               CASE WHEN mc = 'X' THEN 'MANTENIMIENTO_CORRECTIVO' WHEN mp = 'X' THEN 'MANTENIMIENTO_PREVENTIVO'
                    ELSE 'SIN_TIPO' END AS TIPO,
               {strip("CASE WHEN has_obs AND obs <> '' THEN act || ' ' || obs ELSE act END")} AS REPORTE,
               DOCUMENTO
        FROM log0),
sheets AS (SELECT DISTINCT workbook, sheet, sheet_idx FROM sheet_rows),
res AS (SELECT workbook, {key('sheet')} AS sheet_key, arg_max(sheet, sheet_idx) AS sheet, max(sheet_idx) AS sheet_idx
        FROM sheets GROUP BY ALL),
books AS (SELECT DISTINCT workbook FROM sheet_rows WHERE workbook <> 'EEMM seguimiento.gsheet'),
idx_sheet AS (SELECT workbook, sheet_idx FROM res WHERE sheet_key = 'EQUIPOSCRITICOS2019'),
idx_stats AS (SELECT g.workbook, max(g.row_idx) AS max_row,
                     max(CASE WHEN g.row_idx = 6 THEN {_labels('g.cells')} END) AS labels
              FROM g JOIN idx_sheet USING (workbook, sheet_idx) GROUP BY ALL),
req0 AS (SELECT b.workbook, i.sheet_idx AS index_idx, s.max_row, coalesce(s.labels, []::VARCHAR[]) AS labels
         FROM books b LEFT JOIN idx_sheet i USING (workbook) LEFT JOIN idx_stats s USING (workbook)),
req1 AS (SELECT *, list_filter(['EQUIPO', 'NIC', 'SERIE'], lambda c: NOT list_contains(labels, c)) AS miss FROM req0),
req AS (SELECT workbook, CASE WHEN index_idx IS NULL THEN 'missing_sheet' WHEN max_row < 6 THEN 'too_short'
                              WHEN len(miss) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
               CASE WHEN index_idx IS NOT NULL AND max_row >= 6 AND len(miss) > 0 THEN miss ELSE []::VARCHAR[] END
                 AS missing, index_idx, labels
        FROM req1),
idx AS (SELECT g.workbook, g.row_idx AS index_row, g.cells[list_position(r.labels, 'EQUIPO')] AS EQUIPO,
               g.cells[list_position(r.labels, 'NIC')] AS NIC, g.cells[list_position(r.labels, 'SERIE')] AS SERIE,
               {key("g.cells[list_position(r.labels, 'NIC')]")} AS nic_key
        FROM g JOIN req r ON g.workbook = r.workbook AND g.sheet_idx = r.index_idx
        WHERE r.status = 'ok' AND g.row_idx > 6 AND g.cells[list_position(r.labels, 'NIC')] IS NOT NULL),
val AS (SELECT *, NOT (nic_key IN ('0', ',', '', 'NAN', 'NONE') OR regexp_matches(upper(nic_key), 'APA-|AP-|ASSET|COD'))
                    AS valid FROM idx),
used AS (SELECT DISTINCT workbook, sheet_idx FROM log),
st AS (SELECT v.workbook, v.index_row, v.NIC AS nic_raw,
              CASE WHEN NOT v.valid THEN 'invalid_nic' WHEN r.sheet_idx IS NULL THEN 'missing_sheet'
                   WHEN u.sheet_idx IS NULL THEN 'unusable_sheet' ELSE 'processed' END AS status
       FROM val v LEFT JOIN res r ON r.workbook = v.workbook AND r.sheet_key = v.nic_key
                  LEFT JOIN used u ON u.workbook = v.workbook AND u.sheet_idx = r.sheet_idx),
status AS (SELECT *, CASE status WHEN 'missing_sheet' THEN 'Hoja no encontrada'
                                 WHEN 'unusable_sheet' THEN 'Estructura de datos no válida o vacía' END AS reason
           FROM st),
att AS (SELECT v.workbook, v.index_row, r.sheet_idx, l.row_idx, l.fecha_raw, l.TIPO, l.REPORTE, l.DOCUMENTO,
               v.nic_key AS NIC, {norm('v.SERIE')} AS SERIE
        FROM val v JOIN res r ON r.workbook = v.workbook AND r.sheet_key = v.nic_key
                   JOIN log l ON l.workbook = v.workbook AND l.sheet_idx = r.sheet_idx
        WHERE v.valid),
ded AS (SELECT * FROM att
        QUALIFY row_number() OVER (PARTITION BY workbook, NIC, fecha_raw, REPORTE ORDER BY index_row, row_idx) = 1),
{date_ctes_sql},
hist AS (SELECT workbook, index_row, row_idx, FECHA, TIPO, REPORTE, DOCUMENTO, NIC, SERIE,
                strftime(FECHA, '%Y-%m-%d') || '_' || SERIE || '_' || {norm('DOCUMENTO')} || '_' || TIPO AS id_unico
         FROM {date_last} WHERE FECHA IS NOT NULL)"""


_WB = _workbook_ctes()


def _wb(select: str) -> str:
    """A statement over the workbook CTEs; a statement with its own CTEs is appended to them."""
    body = select.strip()
    if body.startswith("WITH "):
        return f"WITH {_WB},\n{body[len('WITH '):]}"
    return f"WITH {_WB}\n{body}"


# Sheets of the tracking spreadsheet routed to datasets.
SHEET_CATALOG_SQL = """
SELECT CASE sheet WHEN 'PMP2025' THEN 'pmp2025' WHEN 'PMP IM>12' THEN 'pmp_im' WHEN 'AE' THEN 'ae' WHEN 'AP' THEN 'ap'
       WHEN 'CS' THEN 'cs' WHEN 'CATASTRO' THEN 'catastro' WHEN 'OT2025' THEN 'ot2025' WHEN 'HDV IM≥12' THEN 'hdv_im'
       WHEN 'AMFE EQUIPOS' THEN 'amfe' END AS dataset, row_idx, cells
FROM sheet_rows
WHERE workbook = 'EEMM seguimiento.gsheet' AND row_idx > 1
  AND sheet IN ('PMP2025', 'PMP IM>12', 'AE', 'AP', 'CS', 'CATASTRO', 'OT2025', 'HDV IM≥12', 'AMFE EQUIPOS')"""

WORKBOOK_SQL = {
    "resolve_sheets": _wb("SELECT workbook, sheet_key, sheet, sheet_idx FROM res"),
    "detect_header": _wb("SELECT workbook, sheet_idx, header_row FROM hdr"),
    "maintenance_log": _wb("SELECT workbook, sheet_idx, row_idx, fecha_raw, TIPO, REPORTE, DOCUMENTO FROM log"),
    "require_columns": _wb("SELECT workbook, status, missing FROM req"),
    "asset_index": _wb("SELECT workbook, index_row, EQUIPO, NIC, SERIE, nic_key FROM idx"),
    "validate_asset_codes": _wb("SELECT workbook, index_row, NIC AS nic_raw, nic_key, valid FROM val"),
    "asset_status": _wb("SELECT workbook, index_row, nic_raw, status, reason FROM status"),
    "attach_asset": _wb("SELECT * FROM att"),
    "dedupe_events": _wb("SELECT * FROM ded"),
    "equipment_history": _wb("SELECT workbook, FECHA, TIPO, REPORTE, DOCUMENTO, NIC, SERIE, id_unico FROM hist"),
    "run_summary": _wb("""
SELECT r.workbook,
       coalesce((SELECT count(*) FROM hist h WHERE h.workbook = r.workbook), 0) AS rows_out,
       coalesce((SELECT count(DISTINCT nic_raw) FROM status s WHERE s.workbook = r.workbook
                 AND s.status = 'processed'), 0) AS processed_nics,
       coalesce((SELECT count(DISTINCT nic_raw) FROM status s WHERE s.workbook = r.workbook
                 AND s.status <> 'processed'), 0) AS unprocessed_nics,
       coalesce((SELECT count(*) FROM status s WHERE s.workbook = r.workbook
                 AND s.status IN ('missing_sheet', 'unusable_sheet')), 0) AS errors
FROM req r WHERE r.status = 'ok'"""),
}

REFERENCE_SQL["sheet_catalog"] = SHEET_CATALOG_SQL
REFERENCE_SQL.update(WORKBOOK_SQL)

WORKBOOK_SQL_MORE = {
    "missing_sheets": _wb("SELECT workbook, index_row, nic_raw, reason FROM status WHERE status = 'missing_sheet'"),
    "unusable_sheets": _wb("SELECT workbook, index_row, nic_raw, reason FROM status WHERE status = 'unusable_sheet'"),
    "error_report": _wb("""
SELECT workbook, index_row, 'NIC ' || nic_raw || ': ' || reason AS line
FROM status WHERE status IN ('missing_sheet', 'unusable_sheet') ORDER BY workbook, index_row"""),
    "error_frequencies": _wb("""
SELECT workbook, reason, count(*) AS n FROM status WHERE status IN ('missing_sheet', 'unusable_sheet') GROUP BY ALL"""),
    "top_errors": _wb("""
WITH f AS (SELECT workbook, reason, count(*) AS n, min(index_row) AS first_row FROM status
           WHERE status IN ('missing_sheet', 'unusable_sheet') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY n DESC, first_row) AS rk FROM f)
SELECT workbook, CAST(rk AS INTEGER) AS rank, reason, n FROM r WHERE rk <= 5"""),
    "unprocessed_sample": _wb("""
WITH d AS (SELECT DISTINCT workbook, nic_raw FROM status WHERE status <> 'processed'),
r AS (SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY encode(nic_raw)) AS rk FROM d)
SELECT workbook, CAST(rk AS INTEGER) AS rank, nic_raw FROM r WHERE rk <= 10"""),
    "order_by_type": _wb("""
WITH t AS (SELECT workbook, index_row, row_idx, TIPO,
                  CAST(list_position(['MANTENIMIENTO_PREVENTIVO', 'MANTENIMIENTO_CORRECTIVO', 'SIN_TIPO',
                                      'TIPO_DESCONOCIDO'], TIPO) AS INTEGER) AS type_rank FROM hist)
SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY type_rank, index_row, row_idx) AS seq FROM t"""),
    "normalize_headers": _wb("""
WITH u AS (SELECT workbook, sheet_idx, labels, generate_subscripts(labels, 1) AS i FROM lay0)
SELECT workbook, sheet_idx, CAST(i - 1 AS INTEGER) AS position, labels[i] AS label FROM u
WHERE list_position(labels, labels[i]) = i"""),
    "resolve_document": _wb("""
SELECT workbook, sheet_idx, doc_label, CAST(list_position(labels, doc_label) - 1 AS INTEGER) AS position
FROM lay WHERE doc_label IS NOT NULL"""),
    "classify_maintenance": _wb("SELECT workbook, sheet_idx, row_idx, TIPO FROM log"),
    "activity_report": _wb("SELECT workbook, sheet_idx, row_idx, REPORTE FROM log"),
    "drop_blank_margin": _wb("""
SELECT s.workbook, s.sheet_idx, s.row_idx, CASE WHEN f.blank THEN s.cells[2:] ELSE s.cells END AS cells
FROM sheet_rows s JOIN flags f USING (workbook, sheet_idx)"""),
    "stack_sheets": _wb("""
WITH u AS (SELECT workbook, sheet_idx, row_idx, cells, labels, generate_subscripts(labels, 1) AS i FROM rowsx)
SELECT workbook, sheet_idx, row_idx, labels[i] AS label, cells[i] AS value FROM u
WHERE list_position(labels, labels[i]) = i"""),
}
REFERENCE_SQL.update(WORKBOOK_SQL_MORE)


def _plan_sql(table: str, category: str, estado: str) -> str:
    text = ["NIC", "SERVICIO", "FRECUENCIA", "MANTENIMIENTO_INTERNO_O_MANTENIMIENTO_EXTERNO_O_CONTRATO", "PROVEEDOR",
            "FP"]
    n = {c: norm(na(c)) for c in text}
    return f"""
SELECT {norm(na('SERIE'))} AS SERIE, {n['NIC']} AS NIC, {category} AS CATEGORIA, {n['SERVICIO']} AS SERVICIO,
       {n['FRECUENCIA']} AS FRECUENCIA,
       {n['MANTENIMIENTO_INTERNO_O_MANTENIMIENTO_EXTERNO_O_CONTRATO']}
         AS MANTENIMIENTO_INTERNO_O_MANTENIMIENTO_EXTERNO_O_CONTRATO,
       {n['PROVEEDOR']} AS PROVEEDOR, {n['FP']} AS FP, {norm(na(estado))} AS ESTADO,
       {norm(na('SERIE'))} AS id_unico
FROM {table}"""


# Maintenance plan: labelled category, normalised text, keyed by serial.
MAINTENANCE_PLAN_SQL = _plan_sql(
    "plan_sheet", f"CASE {na('CATEGORIA')} WHEN 'EC' THEN 'Equipo crítico' WHEN 'ER' THEN 'Equipo relevante' "
                  "ELSE 'NO_DEFINIDO' END", "SITUACION_LPF")
# High maintenance-index plan in the plan's shape.
HIGH_INDEX_PLAN_SQL = _plan_sql("high_index_plan_sheet", "'Equipo con índice de mantenimiento mayor a 12'", "ESTADO")


def _inventory_sql() -> str:
    ctes, last = date_ctes("src", "_raw_date", "FECHA")
    year = strip(na("ANIO_DE_ADQUISICION"))
    return f"""
WITH src AS (
  SELECT {norm(na('SERIE'))} AS SERIE, {na('NOMBRE_EQUIPO')} AS EQUIPO, {na('N_INVENTARIO')} AS N_INVENTARIO,
         {na('MODELO')} AS MODELO, {na('MARCA')} AS MARCA,
         CASE WHEN regexp_matches({year}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                   AND CAST({year} AS DOUBLE) = floor(CAST({year} AS DOUBLE))
              THEN CAST(CAST({year} AS DOUBLE) AS BIGINT) END AS ANIO_DE_ADQUISICION,
         {na('GESTION_AMBIENTAL')} AS GESTION_AMBIENTAL, {na('FECHA')} AS _raw_date,
         {na('RECINTO_SECTOR')} AS RECINTO_SECTOR, {na('RECINTO')} AS RECINTO,
         {na('RESPONSABLE_CATASTRO')} AS RESPONSABLE_CATASTRO
  FROM inventory_sheet), {ctes}
SELECT SERIE, EQUIPO, N_INVENTARIO, MODELO, MARCA, ANIO_DE_ADQUISICION, GESTION_AMBIENTAL, FECHA, RECINTO_SECTOR,
       RECINTO, RESPONSABLE_CATASTRO, SERIE AS id_unico
FROM {last}"""


# Inventory: normalised serial, whole year, parsed survey date, undated rows kept.
EQUIPMENT_INVENTORY_SQL = _inventory_sql()

_CONFORM = {
    "pmp2025": ("plan_sheet", MAINTENANCE_PLAN_SQL), "pmp_im": ("high_index_plan_sheet", HIGH_INDEX_PLAN_SQL),
    "ae": ("handover_sheet", HANDOVER_EVENTS_SQL), "ap": ("loan_sheet", LOAN_EVENTS_SQL),
    "cs": ("dispatch_sheet", SERVICE_DISPATCH_EVENTS_SQL), "catastro": ("inventory_sheet", EQUIPMENT_INVENTORY_SQL),
    "ot2025": ("work_order_sheet", WORK_ORDER_EVENTS_SQL), "hdv_im": ("history_sheet", HIGH_INDEX_HISTORY_SQL),
    "amfe": ("risk_sheet", RISK_REGISTER_SQL),
}

# Rows read and written by each conform job.
CONFORM_ALL_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, (SELECT count(*) FROM {t}) AS rows_read, (SELECT count(*) FROM ({sql})) AS rows_written"
    for d, (t, sql) in _CONFORM.items())

# Record keys seen at least twice per conformed dataset.
KEY_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, id_unico, CAST(sum(c) AS BIGINT) AS n, count(*) AS distinct_rows FROM "
    f"(SELECT *, count(*) AS c FROM ({sql}) WHERE id_unico IS NOT NULL GROUP BY ALL) GROUP BY id_unico HAVING sum(c) >= 2"
    for d, (t, sql) in _CONFORM.items())

_EVENTS = {"ae": HANDOVER_EVENTS_SQL, "ap": LOAN_EVENTS_SQL, "cs": SERVICE_DISPATCH_EVENTS_SQL,
           "ot2025": WORK_ORDER_EVENTS_SQL, "hdv_im": HIGH_INDEX_HISTORY_SQL}
_EVENTS_UNION = "\nUNION ALL\n".join(f"SELECT '{s}' AS source, * FROM ({sql})" for s, sql in _EVENTS.items())
_TIMELINE = _wb(f"""
SELECT * FROM ({_EVENTS_UNION})
UNION ALL
SELECT 'hdv' AS source, FECHA, TIPO, REPORTE, DOCUMENTO, SERIE, id_unico FROM hist""")

REPORT_SQL = {
    "maintenance_plan": MAINTENANCE_PLAN_SQL,
    "high_index_plan": HIGH_INDEX_PLAN_SQL,
    "equipment_inventory": EQUIPMENT_INVENTORY_SQL,
    "conform_all_datasets": CONFORM_ALL_DATASETS_SQL,
    "key_collisions": KEY_COLLISIONS_SQL,
    "device_timeline": _TIMELINE,
    "device_activity_summary": f"""
SELECT SERIE, source, CAST(year(FECHA) AS INTEGER) AS year, count(*) AS n, count(DISTINCT DOCUMENTO) AS n_docs
FROM ({_TIMELINE}) GROUP BY ALL""",
    "device_last_event": f"""
WITH t AS (SELECT * FROM ({_TIMELINE}) WHERE SERIE <> 'NAN'),
r AS (SELECT *, row_number() OVER (PARTITION BY SERIE ORDER BY FECHA DESC, encode(source),
                                   encode(TIPO) NULLS LAST, encode(DOCUMENTO) NULLS LAST,
                                   encode(REPORTE) NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY SERIE) AS n_events FROM t)
SELECT SERIE, source, FECHA, TIPO, DOCUMENTO, n_events FROM r WHERE rk = 1""",
    "events_without_inventory": f"""
WITH e AS (SELECT * FROM ({_EVENTS_UNION}) WHERE SERIE <> 'NAN')
SELECT SERIE, count(*) AS n_events, min(FECHA) AS first_seen, max(FECHA) AS last_seen FROM e
WHERE SERIE NOT IN (SELECT SERIE FROM ({EQUIPMENT_INVENTORY_SQL}) WHERE SERIE IS NOT NULL) GROUP BY SERIE""",
    "plan_coverage": f"""
SELECT SERIE, min(EQUIPO) AS equipo FROM ({EQUIPMENT_INVENTORY_SQL})
WHERE SERIE <> 'NAN' AND SERIE NOT IN (SELECT SERIE FROM ({MAINTENANCE_PLAN_SQL}) UNION SELECT SERIE FROM
                                       ({HIGH_INDEX_PLAN_SQL}))
GROUP BY SERIE""",
    "null_na_tokens": "SELECT " + ", ".join(
        f"{na(c)} AS {c}" for c in ["N", "N_AP", "FECHA", "ANIO", "EQUIPO", "MARCA", "MODELO", "UNIDAD_QUE_ENTREGA",
                                    "SN_EQUIPO_EN_PRESTAMO", "NIC", "OBSERVACIONES"]) + " FROM loan_sheet",
    "extract_worksheets": f"SELECT dataset, count(*) AS rows FROM ({SHEET_CATALOG_SQL}) GROUP BY dataset",
}
REFERENCE_SQL.update(REPORT_SQL)


def _date_format_profile_sql() -> str:
    columns = [("ae", "handover_sheet", "FECHA"), ("ap", "loan_sheet", "FECHA"), ("cs", "dispatch_sheet", "FECHA"),
               ("catastro", "inventory_sheet", "FECHA"), ("hdv_im", "history_sheet", "FECHA"),
               ("ot2025", "work_order_sheet", "FECHA_APERTURA"), ("ot2025", "work_order_sheet", "FECHA_CIERRE"),
               ("amfe", "risk_sheet", "FECHA")]
    withs, parts = [], []
    for i, (dataset, table, column) in enumerate(columns):
        ctes, last = date_ctes(f"p{i}", "_raw", "_f", f"q{i}_", rule="rule")
        withs.append(f"p{i} AS (SELECT {na(column)} AS _raw FROM {table}), {ctes}")
        parts.append(f"SELECT '{dataset}' AS dataset, '{column}' AS \"column\", rule, with_time, count(*) AS n "
                     f"FROM {last} GROUP BY ALL")
    return "WITH " + ",\n".join(withs) + "\n" + "\nUNION ALL\n".join(parts)


# Rows per dataset, date column, deciding date rule and detached time.
DATE_FORMAT_PROFILE_SQL = _date_format_profile_sql()

_NINE = ["pmp2025", "pmp_im", "ae", "ap", "cs", "catastro", "ot2025", "hdv_im", "amfe"]
# Rows in and out of the raw export and of the conform jobs.
DATASET_COUNTS_SQL = f"""
WITH names AS (SELECT unnest({_NINE}) AS dataset),
ext AS (SELECT dataset, count(*) AS n FROM ({SHEET_CATALOG_SQL}) GROUP BY dataset),
con AS ({CONFORM_ALL_DATASETS_SQL})
SELECT 'extract' AS stage, names.dataset, coalesce(ext.n, 0) AS rows_in, coalesce(ext.n, 0) AS rows_out
FROM names LEFT JOIN ext USING (dataset)
UNION ALL
SELECT 'conform' AS stage, dataset, rows_read AS rows_in, rows_written AS rows_out FROM con"""

REFERENCE_SQL["date_format_profile"] = DATE_FORMAT_PROFILE_SQL
REFERENCE_SQL["dataset_counts"] = DATASET_COUNTS_SQL

# Days between consecutive preventive visits per device.
REFERENCE_SQL["maintenance_intervals"] = _wb("""
WITH days AS (SELECT NIC, min(FECHA) AS FECHA FROM hist WHERE TIPO = 'MANTENIMIENTO_PREVENTIVO'
              GROUP BY NIC, CAST(FECHA AS DATE)),
     v AS (SELECT NIC, FECHA, lag(FECHA) OVER (PARTITION BY NIC ORDER BY FECHA) AS previous_visit FROM days)
SELECT NIC, FECHA, previous_visit, CAST(date_diff('day', CAST(previous_visit AS DATE), CAST(FECHA AS DATE)) AS INTEGER)
       AS gap_days FROM v""")

# Where devices are, how they fail and how they are looked after. Each device's moves: the day and the place, if known.
_MOVES = f"""
SELECT SERIE, CAST(FECHA AS DATE) AS day, CASE WHEN strpos(t, ' A ') > 0 THEN nullif({strip("substr(t, strpos(t, ' A ') + 3)")}, '') END AS place
FROM (SELECT *, {norm('REPORTE')} AS t FROM ({LOAN_EVENTS_SQL}))
UNION ALL
SELECT SERIE, CAST(FECHA AS DATE), CASE WHEN {strip('REPORTE')} <> '' THEN {norm('REPORTE')} END FROM (
  SELECT * FROM ({_event_sql("handover_sheet", "SERIE", "FECHA", "N", na("SERVICIO"), "")})
  UNION ALL SELECT * FROM ({_event_sql("dispatch_sheet", "SERIE", "FECHA", "N", na("EMPRESA"), "")}))"""
_PERIODS = f"""
SELECT SERIE, day AS since, lead(day) OVER (PARTITION BY SERIE ORDER BY day) AS until, places
FROM (SELECT SERIE, day, list_sort(list(DISTINCT place) FILTER (place IS NOT NULL)) AS places FROM ({_MOVES})
      WHERE SERIE <> 'NAN' GROUP BY ALL)"""
_REPAIRS = f"""
high AS ({HIGH_INDEX_HISTORY_SQL}),
seen AS (SELECT SERIE, CAST(FECHA AS DATE) AS day, TIPO = 'MANTENIMIENTO_CORRECTIVO' AS repair FROM hist
         UNION ALL SELECT SERIE, CAST(FECHA AS DATE), {norm('TIPO')} IN ('MANTENIMIENTO CORRECTIVO', 'CORRECTIVO', 'MC') FROM high),
repairs AS (SELECT DISTINCT SERIE, day FROM seen WHERE repair AND SERIE <> 'NAN')"""

REFERENCE_SQL["repairs_by_unit"] = _wb(f"""
WITH {_REPAIRS}, periods AS ({_PERIODS}),
placed AS (SELECT r.SERIE, r.day, unnest(CASE WHEN len(p.places) > 0 THEN p.places ELSE [NULL] END) AS place
           FROM repairs r LEFT JOIN periods p ON p.SERIE = r.SERIE AND r.day >= p.since AND (p.until IS NULL OR r.day < p.until))
SELECT place, CAST(year(day) AS INTEGER) AS year, count(*) AS repairs, count(DISTINCT SERIE) AS devices FROM placed GROUP BY ALL""")

REFERENCE_SQL["failure_survival"] = _wb(f"""
WITH names AS (SELECT workbook, nic_key AS NIC, {norm('first(EQUIPO ORDER BY index_row)')} AS equipo FROM idx GROUP BY ALL),
days AS (SELECT workbook, NIC, CAST(FECHA AS DATE) AS day, bool_or(TIPO = 'MANTENIMIENTO_PREVENTIVO') AS visit,
                bool_or(TIPO = 'MANTENIMIENTO_CORRECTIVO') AS failed
         FROM hist WHERE TIPO <> 'SIN_TIPO' AND CAST(FECHA AS DATE) <= DATE '2025-12-31' GROUP BY ALL),
runs AS (SELECT equipo, coalesce(n.day, DATE '2025-12-31') - d.day AS days, coalesce(n.failed, false) AS fails
         FROM days d JOIN names USING (workbook, NIC) LEFT JOIN days n ON n.workbook = d.workbook AND n.NIC = d.NIC
           AND n.day = (SELECT min(day) FROM days m WHERE m.workbook = d.workbook AND m.NIC = d.NIC AND m.day > d.day)
         WHERE d.visit),
ends AS (SELECT equipo, days, count(*) AS failures FROM runs WHERE fails GROUP BY ALL),
risk AS (SELECT equipo, e.days, failures, count(*) AS at_risk FROM ends e JOIN runs r USING (equipo) WHERE r.days >= e.days GROUP BY ALL)
SELECT equipo, CAST(days AS INTEGER) AS days, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY equipo ORDER BY days) AS survival FROM risk""")

REFERENCE_SQL["failure_rate_changes"] = _wb(f"""
WITH {_REPAIRS}, known AS (SELECT SERIE, min(day) AS first FROM seen GROUP BY ALL),
splits AS (SELECT r.SERIE, r.day, r.day - first AS p, DATE '2025-12-31' - r.day + 1 AS q,
                  (SELECT count(*) FROM repairs o WHERE o.SERIE = r.SERIE AND o.day < r.day) AS b,
                  (SELECT count(*) FROM repairs o WHERE o.SERIE = r.SERIE AND o.day BETWEEN r.day AND DATE '2025-12-31') AS a
           FROM repairs r JOIN known USING (SERIE) WHERE r.day > first AND r.day <= DATE '2025-12-31'),
scored AS (SELECT *, CASE WHEN b > 0 THEN b * ln(b / p) ELSE 0 END + a * ln(a / q) - (a + b) * ln((a + b) / (p + q)) AS score
           FROM splits WHERE a / q > b / p),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY SERIE ORDER BY score DESC, day) = 1)
SELECT SERIE, day AS since, b AS repairs_before, a AS repairs_after, b / p * 365 AS rate_before, a / q * 365 AS rate_after, score
FROM best WHERE score >= ln(1000)""")

REFERENCE_SQL["service_turnaround"] = f"""
WITH periods AS ({_PERIODS}),
stays AS (SELECT DISTINCT SERIE, {norm('REPORTE')} AS company, CAST(FECHA AS DATE) AS since
          FROM ({_event_sql("dispatch_sheet", "SERIE", "FECHA", "N", na("EMPRESA"), "")}) WHERE SERIE <> 'NAN')
SELECT company, CAST(year(since) AS INTEGER) AS year, count(*) AS stays, count(*) FILTER (until IS NULL) AS still_out,
       CAST(median(until - since) AS DOUBLE) AS median_days
FROM stays JOIN periods USING (SERIE, since) GROUP BY ALL"""


def _work_order_backlog_sql() -> str:
    opened, first = date_ctes("src", "_open", "_opened", "ba")
    closed, last = date_ctes(first, "_close", "_closed", "bb")
    return f"""
WITH src AS (SELECT {na('OT')} AS OT, {na('FECHA_APERTURA')} AS _open, {na('FECHA_CIERRE')} AS _close, {na('SERVICIO')} AS s
             FROM work_order_sheet), {opened}, {closed},
orders AS (SELECT min(_opened) AS o, min(_closed) AS c, coalesce(min(CASE WHEN {strip('s')} <> '' THEN {norm('s')} END), 'NAN') AS unit
           FROM {last} WHERE OT IS NOT NULL GROUP BY OT HAVING min(_opened) IS NOT NULL),
spans AS (SELECT unit, date_trunc('month', o) AS o, date_trunc('month', CASE WHEN c < o THEN o ELSE c END) AS c FROM orders),
months AS (SELECT unit, unnest(generate_series(min(o), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month FROM spans GROUP BY unit)
SELECT unit, CAST(month AS DATE) AS month, count(*) FILTER (o = month) AS n_opened, count(*) FILTER (c = month) AS n_closed,
       count(*) FILTER (o <= month AND (c IS NULL OR c > month)) AS backlog
FROM months JOIN spans USING (unit) GROUP BY ALL"""


REFERENCE_SQL["work_order_backlog"] = _work_order_backlog_sql()
