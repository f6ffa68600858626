"""Column expressions of the quiz app: options, letters, identities, stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
STRING_LIST = rf"^\s*\[\s*(?:{JSON_STRING}\s*(?:,\s*{JSON_STRING}\s*)*+)?\]\s*$"


def parse_options(c: Column) -> Column:
    """Decode a JSON list of option texts; null unless the whole text is a list of strings."""
    return F.when(c.rlike(STRING_LIST), F.from_json(c, "array<string>", {"mode": "PERMISSIVE"}))


def option_count(options: Column) -> Column:
    """Number of options, null when the list is null."""
    return F.when(options.isNotNull(), F.size(options))


def letter(index: Column) -> Column:
    """0 gives ``A``, 1 gives ``B``...; null for a null or negative index."""
    return F.when(index >= 0, F.chr(index + 65))


def label_options(options: Column) -> Column:
    """Prefix each option with its letter and ``'. '``: ``A. first``, ``B. second``..."""
    return F.transform(options, lambda x, i: F.concat(F.chr(i + 65), F.lit(". "), x))


def answer_letter(answer: Column, options: Column) -> Column:
    """Letter of the answer key when it points inside the option list, else null."""
    return F.when((answer >= 0) & (answer < F.size(options)), letter(answer))


def index_of_letter(labeled: Column, chosen_letter: Column) -> Column:
    """0-based position of the labeled option starting with ``chosen_letter``."""
    pos = F.array_position(F.transform(labeled, lambda x: F.substring(x, 1, 1)), chosen_letter)
    return F.when(chosen_letter.isNotNull() & (pos > 0), (pos - 1).cast("int"))


def resolve_principal(email: Column, preferred_username: Column, user: Column) -> Column:
    """First non-empty of the forwarded email, preferred username and user name.

    Falls back to ``'app_user'`` when all three are missing or empty.
    """
    return F.coalesce(F.nullif(email, F.lit("")), F.nullif(preferred_username, F.lit("")),
                      F.nullif(user, F.lit("")), F.lit("app_user"))


def derived_attempt_id(session_id: Column, question_id: Column) -> Column:
    """Attempt id as a fixed function of (session, question), distinct for distinct pairs.

    The question id is numeric and carries no ``/``, so splitting at the last
    ``/`` recovers the pair: the mapping is injective, and a retried save of
    the same answer produces the same id.
    """
    return F.concat(session_id, F.lit("/"), question_id.cast("string"))


def fresh_uuid() -> Column:
    """A random version-4 UUID in lower-case 8-4-4-4-12 form, per row."""
    return F.expr("uuid()")
