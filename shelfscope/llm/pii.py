"""PII detection and masking using only Spark built-in functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. PII types that resemble ordinary numbers have a base score
too low to be reported without supporting context. The context before a list applies to all of its
entries. No shuffle is required.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "struct<kind:string,start:int,end:int,score:double>"
SPAN_ARRAY_TYPE = f"array<{SPAN_TYPE}>"
_POSITION_TYPE = "struct<start:int,end:int,list_start:int>"
_ITEMS_PER_BLOCK = 128
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.2
# Context words suggesting that a number is not personal data.
NEGATIVE_CONTEXT_WORDS = "version|build|order|invoice|serial|isbn|sku|tracking"
# Matches text that consists only of a separator between two list entries.
_LIST_SEPARATOR_PATTERN = (
    r"(?iU)\A[\s,;/|&*•-]*+(?:(?:and|or|und|oder|et|ou|y|o)[\s/]++){0,2}\z"
)

# IBAN lengths for European countries. Other countries fall back to the generic pattern.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "MK|SI",
    20: "AT|BA|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|ME|RS",
    24: "AD|CZ|ES|MD|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|CY|HU|PL",
    29: "UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_GENERIC_IBAN_PATTERN = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return F.transform(F.array(value), body)[0]


def _step_result(end: Column, output: Column) -> Column:
    """Build the result of one scan step: the position reached and a nullable output."""
    return F.struct(end.alias("end"), output.alias("output"))


def _scan_block(
    items: Column, start: Column, step: Callable, output_type: str
) -> Column:
    """Fold `step(end, item)` over `items` from `start` into one step result with all outputs."""
    array_type = f"array<{output_type}>"

    def advance(acc: Column, item: Column) -> Column:
        def append_output(result: Column) -> Column:
            output = F.array(result["output"]).cast(array_type)
            return _step_result(result["end"], F.concat(acc["output"], output))

        return _let(step(acc["end"], item), append_output)

    return F.aggregate(items, _step_result(start, F.array().cast(array_type)), advance)


def _scan(
    items: Column, step: Callable, output_type: str, initial: Column | int = 0
) -> Column:
    """Run `step(end, item)` over non-empty `items` from `initial` and return the non-null outputs.

    Appending to an array copies it, so items are processed in blocks to avoid quadratic time on
    texts with very many items, such as server logs.
    """

    def scan_in_blocks(items: Column) -> Column:
        def block_step(start: Column, block_start: Column) -> Column:
            return _scan_block(
                F.slice(items, block_start, _ITEMS_PER_BLOCK), start, step, output_type
            )

        block_starts = F.sequence(F.lit(1), F.size(items), F.lit(_ITEMS_PER_BLOCK))
        return _scan_block(
            block_starts, F.lit(initial), block_step, f"array<{output_type}>"
        )["output"]

    return F.filter(
        F.flatten(_let(items, scan_in_blocks)), lambda output: output.isNotNull()
    )


def _utf32_substring(fixed_width: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text. Unlike with UTF-8, the cost depends on the slice length, not its offset."""
    content = F.substring(fixed_width, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), content), "UTF-32")


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether `digits` has a valid Luhn (mod 10) checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether `iban` has a valid mod-97 checksum, with letters A-Z counted as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        multiplier = F.when(character <= "9", 10).otherwise(100)
        return (remainder * multiplier + F.conv(character, 36, 10).cast("int")) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(13, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII type. `score` is a validated match's score before context applies."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str

    def _score(self, fixed_width: Column, position: Column) -> Column:
        def score_context(context: Column) -> Column:
            def contains_any(words: str) -> Column:
                return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

            adjustment = SUPPORT * contains_any(
                self.supporting_words
            ) - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
            return F.round(F.least(self.score + adjustment, F.lit(1.0)), 2)

        def score_from(start: Column) -> Column:
            before = _utf32_substring(
                fixed_width, F.greatest(start - CONTEXT_BEFORE, F.lit(0)), start
            )
            after = _utf32_substring(
                fixed_width, position["end"], position["end"] + CONTEXT_AFTER
            )
            return _let(F.concat_ws(" ", before, after), score_context)

        list_score = F.when(
            position["list_start"] < position["start"],
            score_from(position["list_start"]),
        )
        return F.greatest(score_from(position["start"]), list_score)

    def _scored(self, text: Column, positions: Column) -> Column:
        def score_all(fixed_width: Column) -> Column:
            def to_span(position: Column) -> Column:
                score = self._score(fixed_width, position)
                return F.struct(
                    F.lit(self.kind), position["start"], position["end"], score
                ).cast(SPAN_TYPE)

            return F.transform(positions, to_span)

        return F.when(F.size(positions) > 0, _let(F.encode(text, "UTF-32"), score_all))

    def _locate(self, matches: Column, gaps: Column) -> Column:
        """Compute the positions of validated matches from a running sum of gap and match lengths."""

        def step(previous: Column, i: Column) -> Column:
            def position_at(start: Column) -> Column:
                continues_list = (i > 0) & gaps[i].rlike(_LIST_SEPARATOR_PATTERN)
                list_start = F.when(continues_list, previous["list_start"]).otherwise(
                    start
                )
                return F.struct(start, start + F.length(matches[i]), list_start).cast(
                    _POSITION_TYPE
                )

            position = _let(previous["end"] + F.length(gaps[i]), position_at)
            return _let(
                position,
                lambda pos: _step_result(pos, F.when(self.confirm(matches[i]), pos)),
            )

        initial = F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(_POSITION_TYPE)
        return _scan(
            F.sequence(F.lit(0), F.size(matches) - 1), step, _POSITION_TYPE, initial
        )

    def spans(self, text: Column) -> Column:
        """Return scored spans for the leftmost non-overlapping matches that pass validation."""

        def build_spans(matches: Column) -> Column:
            located = _let(
                F.split(text, self.pattern), lambda gaps: self._locate(matches, gaps)
            )
            scored = _let(located, lambda positions: self._scored(text, positions))
            return F.coalesce(
                F.when(F.size(matches) > 0, scored), F.array().cast(SPAN_ARRAY_TYPE)
            )

        return _let(F.regexp_extract_all(text, F.lit(self.pattern), 0), build_spans)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
)
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.85,
        "email|mail|contact|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.7,
        "ip|host|address|client|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN})\b",
        passes_mod_97,
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `personal_data`, the spans (kind, start, end, score) in `text` scoring at least `min_score`.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code points with an
    exclusive end. Spans of different kinds may overlap, and a null or empty text has no spans. All
    rows are preserved, and an existing `personal_data` column is overwritten. Texts are never
    truncated, and empty input produces empty output.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(*(recognizer.spans(text) for recognizer in recognizers))
    return docs.withColumn(
        "personal_data", F.filter(spans, lambda span: span.score >= min_score)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first span's kind."""

    def apply_masks(fixed_width: Column) -> Column:
        substring = partial(_utf32_substring, fixed_width)

        def step(cursor: Column, span: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            segment = F.when(
                span["start"] >= cursor,
                F.concat(substring(cursor, span["start"]), mask),
            )
            return _step_result(F.greatest(cursor, span["end"]), segment)

        sorted_spans = F.array_sort(
            spans, lambda left, right: left["start"] - right["start"]
        )
        suffix = substring(F.array_max(spans["end"]), F.length(text))
        return F.concat(F.array_join(_scan(sorted_spans, step, "string"), ""), suffix)

    return F.when(
        F.size(spans) > 0, _let(F.encode(text, "UTF-32"), apply_masks)
    ).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the spans in `personal_data` with masks such as `[EMAIL]`, then drop that column.

    Texts without spans, including nulls, are left unchanged.
    """
    masked = _let(
        F.col("personal_data"), lambda spans: _mask_spans(F.col("text"), spans)
    )
    return docs.withColumn("text", masked).drop("personal_data")
