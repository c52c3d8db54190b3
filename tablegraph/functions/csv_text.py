"""CSV dialects for bundle files, and record parsing as column expressions.

Two dialects are in use:

* ``RFC4180`` (what this library writes): fields that hold a comma, quote
  or line break are quoted with ``"``, an inner quote is doubled, leading
  and trailing blanks are kept, timestamps carry microseconds.
* ``BACKSLASH`` (Spark's CSV defaults, found in older bundles): quoted
  fields escape a quote as ``\\"`` and a backslash as ``\\\\``.

In both, an empty unquoted field is null and ``""`` is the empty string.

Parsing works on whole file texts with Java regular expressions, so the
split into records and fields runs inside the JVM: a record is a run of
unquoted text and quoted sections up to an unquoted line feed (empty lines
are not records), and a field is what lies between unquoted commas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CsvDialect:
    name: str
    escape: str
    record_pattern: str
    field_pattern: str
    whole_pattern: str
    unescape_pattern: str
    unescape_replacement: str

    def write_options(self) -> dict[str, str]:
        """Options for ``DataFrameWriter.csv`` that write this dialect losslessly."""
        return {
            "header": "false",
            "sep": ",",
            "quote": '"',
            "escape": self.escape,
            "lineSep": "\n",
            "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "dateFormat": "yyyy-MM-dd",
        }

    def records(self, text: Column) -> Column:
        """Array of the raw records of a file text, without line feeds. A text
        that ends inside quotes was cut off and is one record without fields."""
        return F.when(self._closed(text), F.regexp_extract_all(
            text, F.lit(self.record_pattern), F.lit(0))).otherwise(F.array(text))

    def _closed(self, text: Column) -> Column:
        """Whether every quote that opens in the text is closed in it."""
        return ~text.contains('"') | text.rlike(self.whole_pattern)

    def raw_fields(self, record: Column) -> Column:
        """Array of the raw (still quoted) fields of one record."""
        return F.when(self._closed(record), F.regexp_extract_all(
            record, F.lit(self.field_pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))

    def value(self, raw: Column) -> Column:
        """Field value: unquoted and unescaped; empty unquoted is null."""
        inner = F.regexp_extract(raw, r'(?s)^"(.*)"$', 1)
        return (F.when(raw.startswith('"') & (F.length(raw) >= 2) & raw.endswith('"'),
                       F.regexp_replace(inner, self.unescape_pattern,
                                        self.unescape_replacement))
                .when(raw == "", F.lit(None).cast("string"))
                .otherwise(raw))

    def fields(self, record: Column) -> Column:
        """Array of field values of one record."""
        return F.transform(self.raw_fields(record), self.value)


# Possessive quantifiers keep the Java matcher from recursing per character
# on long fields. The field pattern anchors on a look-behind so that an
# empty first field does not swallow the comma after it.
RFC4180 = CsvDialect(
    name="rfc4180",
    escape='"',
    record_pattern=r'(?:[^"\n]++|"(?:[^"]++|"")*+")++',
    field_pattern=r'(?<=^|,)(?:"(?:[^"]++|"")*+"|[^,]*+)',
    whole_pattern=r'\A(?:[^"]++|"(?:[^"]++|"")*+")*+\z',
    unescape_pattern='""',
    unescape_replacement='"',
)

BACKSLASH = CsvDialect(
    name="backslash",
    escape="\\",
    record_pattern=r'(?s)(?:[^"\n]++|"(?:[^"\\]++|\\.)*+")++',
    field_pattern=r'(?s)(?<=^|,)(?:"(?:[^"\\]++|\\.)*+"|[^,]*+)',
    whole_pattern=r'(?s)\A(?:[^"]++|"(?:[^"\\]++|\\.)*+")*+\z',
    unescape_pattern=r"(?s)\\(.)",
    unescape_replacement="$1",
)

DIALECTS = {d.name: d for d in (RFC4180, BACKSLASH)}


def dialect(name_or_dialect: str | CsvDialect) -> CsvDialect:
    if isinstance(name_or_dialect, CsvDialect):
        return name_or_dialect
    return DIALECTS[name_or_dialect]


# Text forms the importer accepts for its numeric types.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = (r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                r"|NaN|[+-]?Infinity)$")


def fits_type(value: Column, importer_type: Column) -> Column:
    """False when a non-null field cannot be read as its header type."""
    return (value.isNull()
            | ~importer_type.isin("Int", "Long", "Float", "Double")
            | (importer_type.isin("Int", "Long") & value.rlike(INTEGER_TEXT))
            | (importer_type.isin("Float", "Double") & value.rlike(DECIMAL_TEXT)))
