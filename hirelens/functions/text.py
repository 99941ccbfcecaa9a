"""Text rules of the silver job as Spark column expressions.

Regular expressions run in the JVM (``rlike``/``regexp_*``), so every rule
stays inside Spark's own execution; no Python worker is involved.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.vocabulary import (
    CASE_SENSITIVE_SKILLS,
    SKILL_ALIASES,
    SKILLS,
    SYMBOL_END_SKILLS,
)

# A word character: Unicode letter, digit or underscore.
WORD = r"[\p{L}\p{N}_]"
# Unicode white space, including the four information separators that
# Python's str.isspace also counts.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Grounding boundary: no ASCII letter or digit on either side.
_ALNUM = "[A-Za-z0-9]"

# Calendar date in ISO-8601 extended form, optionally with a time and an offset.
ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d([.,]\d+)?)?)?(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?\z"
)

# Work arrangement classes, tested in this priority on the lowercased description.
WORK_TYPE_PATTERNS = [
    ("hybrid", rf"(?<!{WORD})hybrid(?!{WORD})"),
    ("remote", rf"fully remote|100%{SPACE}*remote|work from home|(?<!{WORD})wfh(?!{WORD})|(?<!{WORD})remote(?!{WORD})"),
    ("on-site", rf"(?<!{WORD})on[^\n]?site(?!{WORD})|in[^\n]office|in the office"),
]

# Characters whose case folding reaches an ASCII letter that ``lower`` does
# not produce (long s, dotless i, Kelvin sign, dotted capital I). They are
# folded before the cheap substring test that guards each keyword regex.
_FOLD_FROM = "\u017f\u0131\u212a\u0130"
_FOLD_TO = "siki"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), rf"^{SPACE}+|{SPACE}+$", "")


def is_blank(c) -> Column:
    """Not NULL and holding nothing but Unicode white space (the empty string included)."""
    return col(c).rlike(rf"^{SPACE}*\z")


def normalize_spaces(c) -> Column:
    """Lowercase, collapse white-space runs to one space, trim."""
    return strip_space(F.regexp_replace(F.lower(col(c)), rf"{SPACE}+", " "))


def posting_text(title="title", description="description") -> Column:
    """Title, one space, description; NULL parts count as empty."""
    return F.concat(F.coalesce(col(title), F.lit("")), F.lit(" "), F.coalesce(col(description), F.lit("")))


def salary_flag(c="salary_is_predicted") -> Column:
    """Exactly "1" is true, NULL stays NULL, any other text is false."""
    return col(c) == F.lit("1")


def created_date(c="created") -> Column:
    """The calendar date written at the start of an ISO-8601 timestamp, offset not applied."""
    c = col(c)
    return F.when(c.rlike(ISO_DATETIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def work_type(description="description") -> Column:
    """First matching work arrangement class, or NULL; the title is never used."""
    d = col(description)

    def classify(row):
        low = row["low"]
        expr = None
        for label, pattern in WORK_TYPE_PATTERNS:
            cond = low.rlike(pattern)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return expr

    return F.when(d.isNull() | (d == F.lit("")), F.lit(None).cast("string")).otherwise(
        let({"low": F.lower(d)}, classify))


def _keyword_pattern(term: str) -> str:
    """Boundary regex for one keyword, applied to the folded lowercase text (or, for
    case-sensitive keywords, to the original text)."""
    after = f"(?={WORD})" if term in SYMBOL_END_SKILLS else f"(?!{WORD})"
    literal = term if term in CASE_SENSITIVE_SKILLS else term.lower()
    return rf"(?<!{WORD})\Q{literal}\E{after}"


def _is_word(term: str) -> bool:
    return re.fullmatch(r"\w+", term) is not None


def folded_lower(text: Column) -> Column:
    """Lowercase text in which every character case-folding to an ASCII letter has become it."""
    return F.lower(F.translate(text, _FOLD_FROM, _FOLD_TO))


def let(values: dict, body) -> Column:
    """Evaluate each expression in ``values`` once per row and pass them to ``body``.

    Spark re-evaluates an expression at every place it is referenced inside
    conditional branches; binding it to a lambda variable computes it once.
    """
    bound = F.array(F.struct(*[v.alias(k) for k, v in values.items()]))
    return F.element_at(F.transform(bound, body), 1)


def tag_skills(text: Column, vocabulary=None) -> Column:
    """Vocabulary terms found in ``text``, in vocabulary order, never NULL.

    A keyword made only of word characters is found exactly when it equals a
    maximal run of word characters, so those keywords are looked up in the
    set of the folded text's word runs: one linear scan of the text instead
    of one regex per keyword. Keywords containing spaces or symbols, and the
    case-sensitive ones, keep a boundary regex behind a cheap substring test.
    Each term is tested on its own, so overlapping terms all count.
    """
    vocabulary = list(SKILLS if vocabulary is None else vocabulary)
    singles = [t for t in vocabulary if _is_word(t) and t not in CASE_SENSITIVE_SKILLS]
    others = [t for t in vocabulary if t not in singles]
    position = {t: i for i, t in enumerate(vocabulary)}

    def hit(i, term):
        return F.struct(F.lit(i).cast("int").alias("i"), F.lit(term).alias("term"))

    lookup = F.create_map(*[x for t in singles for x in (F.lit(t.lower()), hit(position[t], t))])

    def build(row):
        original, folded = row["t"], row["f"]
        parts = []
        if singles:
            runs = F.regexp_extract_all(folded, F.lit(f"{WORD}+"), 0)
            present = F.array_intersect(F.array(*[F.lit(t.lower()) for t in singles]), runs)
            parts.append(F.transform(present, lambda w: F.element_at(lookup, w)))
        if others:
            found = []
            for term in others:
                source = original if term in CASE_SENSITIVE_SKILLS else folded
                needle = term if term in CASE_SENSITIVE_SKILLS else term.lower()
                cond = source.contains(F.lit(needle)) & source.rlike(_keyword_pattern(term))
                found.append(F.when(cond, hit(position[term], term)))
            parts.append(F.array_compact(F.array(*found)))
        merged = F.array_sort(F.concat(*parts)) if len(parts) > 1 else parts[0]
        return F.transform(merged, lambda e: e["term"])

    return let({"t": text, "f": folded_lower(text)}, build)


# The alias keys that also ground a canonical name, by its lower case: "AWS" by "amazon web services".
SPELLINGS = {}
for _key, _name in SKILL_ALIASES.items():
    SPELLINGS.setdefault(_name.lower(), []).append(_key)


def _spellings_map() -> Column:
    return F.create_map(*[c for name, keys in SPELLINGS.items() for c in (F.lit(name), F.array(*map(F.lit, keys)))])


def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in SKILL_ALIASES.items() for x in kv])


def canonical_skill(x: Column) -> Column:
    """Stripped skill mapped through the alias table, else the stripped form in its own case."""
    stripped = strip_space(x)
    return F.coalesce(F.try_element_at(_alias_map(), F.lower(stripped)), stripped)


def canonicalize_skills(skills) -> Column:
    """Map each element to its canonical spelling; keeps length, order, duplicates and NULLs."""
    return F.transform(col(skills), lambda x: F.when(x.isNotNull(), canonical_skill(x)))


def _quoted(literal: Column) -> Column:
    """A regex matching ``literal`` exactly, safe for any text."""
    return F.concat(F.lit(r"\Q"), F.replace(literal, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def grounded(spelling: Column, text: Column, folded: Column) -> Column:
    """``spelling`` occurs in ``text`` ignoring case, with no ASCII letter or digit next to it.

    ``folded`` is the text from :func:`folded_lower`: a spelling in ASCII that it does not hold needs no regex.
    """
    pattern = F.concat(F.lit(f"(?iu)(?<!{_ALNUM})"), _quoted(spelling), F.lit(f"(?!{_ALNUM})"))
    beyond_ascii = F.octet_length(spelling) > F.char_length(spelling)
    return (beyond_ascii | folded.contains(F.lower(spelling))) & F.regexp_like(text, pattern)


def skill_candidates(skills, text: Column, folded: Column) -> Column:
    """Per element: its canonical form and whether it is kept by grounding."""
    spellings = _spellings_map()

    def one(x):
        canon = canonical_skill(x)
        forms = F.array_union(
            F.array(F.lower(x), F.lower(canon)),
            F.coalesce(F.try_element_at(spellings, F.lower(canon)), F.array().cast("array<string>")),
        )
        keep = x.isNotNull() & (strip_space(x) != F.lit("")) & F.exists(forms, lambda s: grounded(s, text, folded))
        return F.struct(canon.alias("canon"), F.coalesce(keep, F.lit(False)).alias("keep"))

    return F.transform(F.coalesce(col(skills), F.array().cast("array<string>")), one)


def first_kept(candidates) -> Column:
    """Canonical names of kept candidates, each first occurrence ignoring case, in order."""
    c = col(candidates)
    firsts = F.filter(
        c,
        lambda e, i: e["keep"]
        & ~F.exists(F.slice(c, 1, i), lambda p: p["keep"] & (F.lower(p["canon"]) == F.lower(e["canon"]))),
    )
    return F.transform(firsts, lambda e: e["canon"])


def clean_skills(skills, text: Column) -> Column:
    """Ground, canonicalize and deduplicate (ignoring case) a skill list against its posting text."""
    return let({"s": col(skills), "t": text, "f": folded_lower(text)},
               lambda r: let({"c": skill_candidates(r["s"], r["t"], r["f"])}, lambda k: first_kept(k["c"])))


def distinct_present(skills) -> Column:
    """Distinct non-blank elements, compared exactly."""
    return F.array_distinct(F.filter(col(skills), lambda x: x.isNotNull() & (strip_space(x) != F.lit(""))))


# The same white-space class in RE2 syntax, for reference SQL run by DuckDB.
SQL_SPACE = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def sql_blank(column: str) -> str:
    """DuckDB predicate: ``column`` is not NULL and holds only white space."""
    return f"({column} IS NOT NULL AND regexp_full_match({column}, '{SQL_SPACE}*'))"


def sql_strip(column: str) -> str:
    return f"regexp_replace({column}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')"


def sql_created_date(column: str) -> str:
    """DuckDB form of :func:`created_date`."""
    iso = (r"^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d([.,]\d+)?)?)?"
           r"(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?$")
    return (f"CASE WHEN regexp_matches({column}, '{iso}') "
            f"THEN CAST(try_strptime(substr({column}, 1, 10), '%Y-%m-%d') AS DATE) END")
