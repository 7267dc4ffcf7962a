"""Page extraction: stored snapshots to rows of raw strings.

Each page is parsed once inside an Arrow task (``mapInArrow``); the page step
only finds nodes and emits raw strings with their positions, and every
decision about them (which anchor, which kind, which date) is made afterwards
in column expressions. Only the snapshot id, URL and HTML columns enter the
Python task, and pages are filtered (status, URL) before it, so the scan
reads only what the extractor needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusforge.functions import html as H

ANCHOR = "struct<pos:int, text:string, href:string>"


def successful(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose fetch succeeded (status 200 with a body)."""
    return snapshots.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def _anchor_rows(anchors: list) -> list[dict]:
    return [
        {"pos": i, "text": a.first_direct_text(), "href": a.get("href")}
        for i, a in enumerate(anchors)
    ]


# ---------------------------------------------------------------------------
# Extractors: tree -> list of row dicts (without the snapshot id).


def extract_index_links(doc: H.Element, scope: str) -> list[dict]:
    """Every anchor inside an element matched by ``scope``."""
    anchors = H.anchors_under(H.select(doc, scope))
    return [
        {"anchor_no": i, "label": a.first_direct_text(), "href": a.get("href")}
        for i, a in enumerate(anchors)
    ]


def extract_calendar(doc: H.Element) -> list[dict]:
    """Meetings of the calendar page with their three link slots."""
    rows = []
    group_no = 0
    press_sel = H.compile_selector(".col-md-4:nth-child(4)")
    for panel_no, panel in enumerate(H.select(doc, ".panel-default")):
        heading = next(iter(H.texts_under(H.select(panel, ".panel-heading"))), None)
        for meeting in H.select(panel, ".fomc-meeting"):
            month = next(iter(H.texts_under(H.select(meeting, ".fomc-meeting__month"))), None)
            days = next(iter(H.texts_under(H.select(meeting, ".fomc-meeting__date"))), None)
            minutes = H.select(meeting, ".fomc-meeting__minutes")
            rows.append(
                {
                    "group_no": group_no,
                    "panel_no": panel_no,
                    "heading": heading,
                    "month": month,
                    "days": days,
                    "minutes_text": "".join(H.texts_under(minutes)) if minutes else None,
                    "minutes_anchors": _anchor_rows(H.anchors_under(minutes)),
                    "statement_anchors": _anchor_rows(H.anchors_under(H.select(meeting, ".col-lg-2"))),
                    "press_anchors": _anchor_rows(H.anchors_under(H.select(meeting, press_sel))),
                }
            )
            group_no += 1
    return rows


def extract_historical(doc: H.Element) -> list[dict]:
    """Every anchor of each meeting panel with its heading and context."""
    rows = []
    for group_no, panel in enumerate(H.select(doc, ".panel-default")):
        h5 = H.select(panel, "h5")
        heading = h5[0].first_direct_text() if h5 else None
        for anchor_no, a in enumerate(H.anchors_under([panel])):
            parent = a.parent
            rows.append(
                {
                    "group_no": group_no,
                    "anchor_no": anchor_no,
                    "heading": heading,
                    "anchor_text": a.first_direct_text(),
                    "context_text": " ".join(t.data for t in parent.texts()),
                    "href": a.get("href"),
                }
            )
    return rows


def extract_release_table(doc: H.Element) -> list[dict]:
    """Rows of a release table: first cell text and the row's anchors."""
    rows = []
    seen: dict[int, H.Element] = {}
    for body in H.select(doc, "tbody"):
        for tr in body.descendants():
            if tr.tag == "tr":
                seen.setdefault(tr.order, tr)
    for row_no, tr in enumerate(seen[k] for k in sorted(seen)):
        cells = [d for d in tr.descendants() if d.tag == "td"]
        rows.append(
            {
                "row_no": row_no,
                "first_cell": cells[0].first_text() if cells else None,
                "anchors": _anchor_rows(H.anchors_under([tr])),
            }
        )
    return rows


def extract_body(doc: H.Element) -> list[dict]:
    """Text of the article block, or of the paragraphs when it has none."""
    article = [el for el in doc.descendants() if el.get("id") == "article"]
    parts = H.texts_under(article)
    if parts:
        return [{"parts": parts, "fallback": False}]
    paragraphs = [el for el in doc.descendants() if el.tag == "p"]
    return [{"parts": H.texts_under(paragraphs), "fallback": True}]


def _release_time(doc: H.Element) -> str | None:
    times = H.select(doc, ".article__time")
    if not times:
        return None
    first = times[0].first_direct_text()
    return first.strip() if first is not None else None


def extract_statement(doc: H.Element) -> list[dict]:
    """Release date and body text of a statement page."""
    blocks = H.select(doc, ".col-md-8")
    if not blocks:
        return []
    return [{"release_raw": _release_time(doc), "parts": H.texts_under(blocks[1:])}]


def extract_note(doc: H.Element) -> list[dict]:
    """Release date and body text of an implementation-note page."""
    if not H.select(doc, ".article__time"):
        return []
    rows = [el for el in doc.descendants() if "row" in el.classes]
    parents: dict[int, int] = {}
    for r in rows:
        parents[id(r.parent)] = parents.get(id(r.parent), 0) + 1
    if not parents or max(parents.values()) < 3:
        return []
    body = H.select(doc, ".row ~ .row + .row .col-xs-12")
    return [{"release_raw": _release_time(doc), "parts": H.texts_under(body)}]


def extract_landing(doc: H.Element) -> list[dict]:
    """Anchors of the link panels of a press-conference landing page."""
    anchors = H.anchors_under(H.select(doc, ".panel-padded"))
    return [{"anchors": _anchor_rows(anchors)}] if anchors else []


def extract_document(doc: H.Element) -> list[dict]:
    """Every content layout of a target page from one parse: body text,
    statement and implementation-note content, and landing-page anchors.
    A layout the page does not have is null."""
    body = extract_body(doc)
    statement = extract_statement(doc)
    note = extract_note(doc)
    landing = extract_landing(doc)
    return [
        {
            "body_parts": body[0]["parts"],
            "body_fallback": body[0]["fallback"],
            "statement": statement[0] if statement else None,
            "note": note[0] if note else None,
            "landing_anchors": landing[0]["anchors"] if landing else None,
        }
    ]


# ---------------------------------------------------------------------------
# Arrow wrappers


# Extracted rows per output Arrow batch. The input side is bounded by the
# session's ``spark.sql.execution.arrow.maxRecordsPerBatch``; for large pages
# a few hundred pages per batch keeps a Python worker's memory small.
OUTPUT_ROWS_PER_BATCH = 4096


def _mapper(extract: Callable, key_cols: list[str], out_schema: StructType, with_scope: bool):
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pages are converted to Python one at a time, never a whole batch.
            htmls = batch.column("html")
            keys = {k: batch.column(k) for k in key_cols}
            scopes = batch.column("scope") if with_scope else None
            out = []
            for i in range(batch.num_rows):
                page = htmls[i].as_py()
                if page is None:
                    continue
                doc = H.parse(page)
                found = extract(doc, scopes[i].as_py()) if with_scope else extract(doc)
                if not found:
                    continue
                key_values = {k: c[i].as_py() for k, c in keys.items()}
                for row in found:
                    row.update(key_values)
                    out.append(row)
                if len(out) >= OUTPUT_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return run


def map_pages(
    pages: DataFrame, extract: Callable, fields: str, key_cols=("snapshot_id",), with_scope=False
) -> DataFrame:
    """Run an extractor over the ``html`` column of ``pages``.

    ``fields`` is the DDL of the extractor's own columns; the key columns are
    carried through from the page row.
    """
    key_cols = list(key_cols)
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*key_cols).schema)
    out_schema = StructType.fromDDL(f"{key_ddl}, {fields}")
    needed = key_cols + ["html"] + (["scope"] if with_scope else [])
    return pages.select(*needed).mapInArrow(
        _mapper(extract, key_cols, out_schema, with_scope), out_schema
    )


CALENDAR_FIELDS = (
    f"group_no int, panel_no int, heading string, month string, days string, minutes_text string, "
    f"minutes_anchors array<{ANCHOR}>, statement_anchors array<{ANCHOR}>, press_anchors array<{ANCHOR}>"
)
HISTORICAL_FIELDS = (
    "group_no int, anchor_no int, heading string, anchor_text string, context_text string, href string"
)
RELEASE_FIELDS = f"row_no int, first_cell string, anchors array<{ANCHOR}>"
BODY_FIELDS = "parts array<string>, fallback boolean"
CONTENT_FIELDS = "release_raw string, parts array<string>"
LANDING_FIELDS = f"anchors array<{ANCHOR}>"
INDEX_FIELDS = "anchor_no int, label string, href string"
DOCUMENT_FIELDS = (
    "body_parts array<string>, body_fallback boolean, "
    f"statement struct<{CONTENT_FIELDS}>, note struct<{CONTENT_FIELDS}>, landing_anchors array<{ANCHOR}>"
)
