"""Secrets in texts: known shapes, and strings too random to be words.

Everything is a column expression. Patterns find passwords in assignments, access keys and long
hexadecimal strings. Other candidates are long strings of letters and digits; a window slides
over each, the counts of its characters change by one entering and one leaving, and
with them the window's entropy. Windows above their character class's limit are a secret.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates that match ``pattern`` need ``bits`` of entropy for each character of a window."""

    pattern: str
    bits: float


# The first class that fits a candidate counts. Words without digits are no candidates.
# Fewer different characters give less entropy: of random strings of WINDOW characters
# about one in 200 stays below the limit of its alphabet.
CLASSES = (
    CharacterClass(r"^[0-9=_/+-]+$", float("inf")),
    CharacterClass(r"^[0-9a-fA-F-]+$", 3.0),
    CharacterClass(r"^(?=.*[2-7])([A-Z2-7]+|[a-z2-7]+)=*$", 3.28),
    CharacterClass(r"^(?=.*[0-9])([A-Z0-9]+|[a-z0-9]+)=*$", 3.34),
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+=*$", 3.58),
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 3.7),
)
# Strings that look random but are no secrets: placeholders, and checksums with their method's name.
ALLOWED = (r"(?i)example|placeholder|x{6,}|0123456789|abcdefgh", r"(?i)^(sha(1|256|384|512)|md5)[-_=]")


def _placed(text: Column, pattern: str, kind: str, parts: Column | None = None) -> Column:
    """All matches with their places: an array of struct(start, kind, end, match)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>").alias("all"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.char_length(pair["gap"])
        end = first + F.char_length(pair["match"])
        one = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(one)).alias("all"))

    pairs = F.zip_with(between, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    placed = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, add, lambda state: state["all"])
    return F.when(F.size(found) > 0, placed).otherwise(start["all"])


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits for each character, of any ``window`` characters in a row.

    A string with fewer characters is one window. The state holds a count for each printable character
    and the sum of n * log2(n) over them, which one character changes in one place. Each step gets
    the characters that enter and leave, so the work grows with the string's length and not its square.
    """
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c) - 32)
    leaving = F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes)
    moves = F.filter(F.zip_with(codes, leaving, lambda a, b: F.struct(a.alias("enters"), b.alias("leaves"))), lambda m: m["enters"].isNotNull())

    def change(state: Column, place: Column, by: int) -> Column:
        n = F.get(state["counts"], place)
        counts = F.transform(state["counts"], lambda x, k: F.when(k == place, x + by).otherwise(x))
        return F.struct(counts.alias("counts"), (state["sum"] + weight(n + by) - weight(n)).alias("sum"), (state["size"] + by).alias("size"), state["least"].alias("least"))

    def step(state: Column, move: Column) -> Column:
        state = change(state, move["enters"], 1)
        return F.when(move["leaves"].isNotNull(), _lowest(change(state, move["leaves"], -1))).when(state["size"] == window, _lowest(state)).otherwise(state)

    def _lowest(state: Column) -> Column:
        return F.struct(state["counts"].alias("counts"), state["sum"].alias("sum"), state["size"].alias("size"), F.least(state["least"], state["sum"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), 96).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("size"), F.lit(float("inf")).alias("least"))
    return F.aggregate(moves, start, step, lambda state: F.log2(state["size"].cast("double")) - F.least(state["least"], state["sum"]) / state["size"])


def _random(text: Column) -> Column:
    def secret(span: Column) -> Column:
        value, limit = span["match"], F.lit(float("inf"))
        for kind in reversed(CLASSES):
            limit = F.when(value.rlike(kind.pattern), F.lit(kind.bits)).otherwise(limit)
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | value.rlike(pattern)
        return F.when(allowed | (limit == float("inf")), False).otherwise(window_entropy(value) >= limit)

    return F.filter(_placed(text, CANDIDATE, "random"), secret)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``secrets``: an array of struct(start, kind, end, match) in the order of start, then kind.

    ``kind`` is a place in KINDS; start and end are in characters, end exclusive. Kinds may overlap: a
    random string is also reported where another kind has it. A null text has no secrets.
    A column named ``secrets`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    long_enough = F.filter(
        _placed(value, ASSIGN, "assign"), lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 6
    )
    found = F.concat(long_enough, _placed(value, ACCESS, "access"), _placed(value, HEX, "hex"), _random(value))
    return docs.withColumn("secrets", F.array_sort(found))


def redacted(docs: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """Replaces every secret in the texts by ``mark``; overlapping ones by one mark.

    In assignments only the value goes. Texts without secrets, null ones among
    them, stay as they are.
    """
    rows = find_secrets(docs, text)
    value = F.col(text)

    def cut(state: Column, span: Column) -> Column:
        start = F.when(span["kind"] == 0, span["end"] - F.char_length(F.regexp_extract(span["match"], ASSIGN, 2))).otherwise(span["start"])
        inside = start < state["at"]
        kept = F.when(inside, F.array()).otherwise(F.array(F.substr(value, state["at"] + 1, start - state["at"]), F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], kept).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(value, state["at"] + 1))
    return rows.withColumn(text, F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(value)).drop("secrets")
