"""Invoice and self-bill documents: catalog, XML flattening and quarantine.

The documents are XML held in the ``content`` column of the file table. Billed
quantities may lie at any depth below their record, which no declared XML schema
can say, so a vectorised function walks each document and returns its
quantities as one array of text fields in document order. Everything after that,
typing included, is DataFrame work: one ``posexplode`` gives the rows, the position
in the array is the document order, and no window or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasaudit.functions import clean_text, parse_day

#: Text of one billed quantity as it stands in the document; typed afterwards, so a bad value
#: nulls one field instead of failing the record.
RAW_FIELDS = (
    "line_sequence", "product_name", "category", "line_name", "detail", "billing_start", "gas_day", "direction",
    "service_rate_type", "contract_ref", "start_hour", "end_hour", "qty", "qty_unit", "up", "up_unit", "amount",
)
DOCUMENT_TYPE = (
    "struct<well_formed:boolean,rows:array<struct<"
    + ",".join(f"{f}:string" for f in RAW_FIELDS)
    + ",has_quantity:boolean,has_formula:boolean>>>"
)

#: Parsed rows take many times the memory of their document, so few documents are held at once.
DOCUMENTS_AT_ONCE = 20

LINE_COLUMNS = (
    "invoice_file", "folder", "seq", "line_sequence", "product_name", "category", "line_name",
    "detail", "billing_start", "gas_day", "direction", "service_rate_type", "contract_ref",
    "start_hour", "end_hour", "has_quantity", "has_formula", "qty", "qty_unit", "up", "up_unit",
    "amount",
)


def invoice_catalog(files: DataFrame) -> DataFrame:
    """XML files of the invoice folders with the invoice number of each.

    The number is the first ten digits of the first run of at least ten
    digits in the file name, or the whole name when there is none. The
    content is not looked at.
    """
    digits = F.regexp_extract("file_name", r"(\d{10})", 1)
    return files.filter(F.lower("file_name").endswith(".xml")).select(
        "file_path",
        "folder",
        "file_name",
        F.when(digits != "", digits).otherwise(F.col("file_name")).alias("invoice_number"),
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each catalogued document once.

    Columns: file_path, folder, reason (null when readable, else 'no content'
    or 'malformed') and rows, the document's billed quantities flattened in
    document order.
    """
    xml_files = files.filter(F.lower("file_name").endswith(".xml"))
    parsed = xml_files.select(
        "file_path",
        "folder",
        read_documents("content").alias("doc"),
        F.when(F.col("content").isNull() | (F.trim("content") == ""), F.lit("no content")).alias("empty"),
    )
    reason = F.coalesce(F.col("empty"), F.when(~F.col("doc.well_formed"), F.lit("malformed")))
    return parsed.select(
        "file_path",
        "folder",
        reason.alias("reason"),
        F.when(reason.isNull(), F.transform("doc.rows", _typed_line)).alias("rows"),
    )


def _name(element: ElementTree.Element) -> str:
    """The element's name without its namespace."""
    return element.tag.rpartition("}")[2] if isinstance(element.tag, str) else ""


def _child(element: ElementTree.Element | None, name: str) -> ElementTree.Element | None:
    return None if element is None else next((c for c in element if _name(c) == name), None)


def _text(element: ElementTree.Element | None, name: str) -> str | None:
    found = _child(element, name)
    return None if found is None else found.text


def _attribute(element: ElementTree.Element | None, name: str) -> str | None:
    return None if element is None else element.get(name)


def document_rows(content: str | None) -> dict:
    """Whether a document is well-formed as a whole, and its billed quantities in document order.

    A record is an InvoiceLine directly under an InvoiceLines of a CustomerProduct; its quantities lie
    anywhere below it. A record without any gives one row.
    """
    try:
        root = ElementTree.fromstring(content or "")
    except (ElementTree.ParseError, ValueError):
        return {"well_formed": False, "rows": []}
    rows = []
    for product in (e for e in root.iter() if _name(e) == "CustomerProduct"):
        name = _text(product, "ProductName")
        records = (r for lines in product if _name(lines) == "InvoiceLines" for r in lines if _name(r) == "InvoiceLine")
        for record in records:
            for quantity in [e for e in record.iter() if _name(e) == "BilledQuantity"] or [None]:
                formula, more = _child(quantity, "PriceFormulaInformation"), _child(quantity, "AdditionalInformation")
                qty, up = _child(formula, "QTY"), _child(formula, "UP")
                values = (
                    record.get("InvoiceLineSequence"), name, _text(record, "InvoiceLineGroup"), _text(record, "InvoiceLine"),
                    _text(record, "InvoiceLineDetail"), _text(record, "BillingStartDate"), _text(quantity, "EconomicStartDate"),
                    _text(more, "Direction"), _text(more, "ServiceRateType"), _text(more, "ContractReference"),
                    _text(more, "ServiceStartGasHour"), _text(more, "ServiceEndGasHour"), _attribute(qty, "QTY"),
                    _attribute(qty, "QTYUnit"), _attribute(up, "UP"), _attribute(up, "UPUnit"), _text(quantity, "BilledQuantityAmount"),
                )
                found = {"has_quantity": quantity is not None, "has_formula": formula is not None}
                rows.append(dict(zip(RAW_FIELDS, values)) | found)
    return {"well_formed": True, "rows": rows}


def read_documents(content: str) -> Column:
    """``document_rows`` of a text column."""

    @F.pandas_udf(DOCUMENT_TYPE)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return parsed_batches(batches)

    return read(content)


def parsed_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """``document_rows`` of all texts, ``DOCUMENTS_AT_ONCE`` at a time."""
    for contents in batches:
        for at in range(0, len(contents), DOCUMENTS_AT_ONCE):
            some = contents.iloc[at : at + DOCUMENTS_AT_ONCE]
            yield pd.DataFrame([document_rows(c) for c in some], columns=["well_formed", "rows"])


def invoice_file_rejects(parsed: DataFrame) -> DataFrame:
    """Catalogued files that hold no content or are not well-formed XML."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_path", "folder", "reason")


def _typed_line(line: Column) -> Column:
    """A billed quantity's text fields as trimmed text, days and numbers."""
    days, whole, numbers = ("billing_start", "gas_day"), ("start_hour", "end_hour"), ("qty", "up", "amount")

    def typed(name: str) -> Column:
        value = clean_text(line[name])
        if name in days:
            return parse_day(value)
        if name in whole or name in numbers:
            return value.try_cast("int" if name in whole else "double")
        return value

    return F.struct(*[typed(n).alias(n) for n in RAW_FIELDS], line["has_quantity"].alias("has_quantity"), line["has_formula"].alias("has_formula"))


def invoice_lines(parsed: DataFrame) -> DataFrame:
    """One row per billed quantity of every readable document.

    A record (an InvoiceLine directly under a product's InvoiceLines) without
    any billed quantity gives one row with ``has_quantity`` false. ``seq`` is
    the 1-based position of the row in document order within its file.
    """
    exploded = parsed.filter(F.col("reason").isNull()).select(
        F.col("file_path").alias("invoice_file"),
        "folder",
        F.posexplode("rows").alias("pos", "line"),
    )
    return exploded.select(
        "invoice_file",
        "folder",
        (F.col("pos") + 1).cast("bigint").alias("seq"),
        "line.*",
    ).select(*LINE_COLUMNS)


def dedupe_self_bills(catalog: DataFrame) -> DataFrame:
    """One self-bill file per invoice number: the smallest file name wins.

    A grouped ``min`` over (file_name, file_path) is combined map-side, so a
    number with many re-sent copies never lands whole in one task.
    """
    first = F.min(F.struct("file_name", "file_path"))
    return (
        catalog.filter(F.col("folder") == "self_bills")
        .groupBy("invoice_number")
        .agg(first.alias("f"))
        .select("invoice_number", F.col("f.file_path").alias("file_path"), F.col("f.file_name").alias("file_name"))
    )


def resent_invoice_files(catalog: DataFrame) -> DataFrame:
    """Files whose invoice number has other files in the same folder: re-sent copies.

    One row per such file with the number of copies and ``kept``, true for
    the first copy by file name (the one self-bill matching uses; every
    bill copy is audited, so bill copies here are audited more than once).
    The copy count and first name are grouped aggregates combined map-side,
    so a number with a very large group of copies is never gathered into
    one task or one list.
    """
    per_number = catalog.groupBy("folder", "invoice_number").agg(
        F.count(F.lit(1)).alias("copies"), F.min("file_name").alias("_first")
    )
    return (
        catalog.join(per_number.filter(F.col("copies") > 1), ["folder", "invoice_number"])
        .select(
            "folder", "invoice_number", "file_path", "file_name", "copies",
            (F.col("file_name") == F.col("_first")).alias("kept"),
        )
    )


# Reference SQL (DuckDB) of the catalog and of the self-bill choice, used by
# the tests to check the Spark jobs over the same input tables.
INVOICE_FILE_CATALOG_SQL = r"""
SELECT file_path, folder, file_name,
       COALESCE(NULLIF(regexp_extract(file_name, '(\d{10})', 1), ''), file_name) AS invoice_number
FROM invoice_files
WHERE lower(file_name) LIKE '%.xml'
"""

SELF_BILL_DEDUPE_SQL = r"""
SELECT invoice_number, arg_min(file_path, file_name) AS file_path, min(file_name) AS file_name
FROM (
  SELECT file_path, file_name,
         COALESCE(NULLIF(regexp_extract(file_name, '(\d{10})', 1), ''), file_name) AS invoice_number
  FROM invoice_files
  WHERE lower(file_name) LIKE '%.xml' AND folder = 'self_bills'
)
GROUP BY invoice_number
"""

RESENT_INVOICE_FILES_SQL = r"""
WITH catalog AS (
  SELECT file_path, folder, file_name,
         COALESCE(NULLIF(regexp_extract(file_name, '(\d{10})', 1), ''), file_name) AS invoice_number
  FROM invoice_files
  WHERE lower(file_name) LIKE '%.xml'
), numbers AS (
  SELECT folder, invoice_number, count(*) AS copies, min(file_name) AS first_name
  FROM catalog GROUP BY folder, invoice_number HAVING count(*) > 1
)
SELECT c.folder, c.invoice_number, c.file_path, c.file_name, n.copies, c.file_name = n.first_name AS kept
FROM catalog c JOIN numbers n ON c.folder = n.folder AND c.invoice_number = n.invoice_number
"""
