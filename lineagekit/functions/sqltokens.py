"""Column expressions for reading SQL text as a sequence of tokens.

A script is cut into tokens with one regular expression whose alternatives are
tried left to right at each position: comments and quoted text come first, so
keywords inside them never count. Every match also swallows the whitespace in
front of it, which makes the matches cover the text without gaps; a running sum
of match lengths then gives each token its character offset.

Only possessive quantifiers and single-character lazy loops are used, so a
40,000-character literal is matched iteratively and cannot overflow the JVM stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = (
    r"(?s)\s*+(?:"
    r"/\*.*?(?:\*/|\z)"                     # block comment; an unclosed one runs to the end
    r"|--[^\r\n]*+"                         # line comment, without its line break
    r"|'[^']*+(?:''[^']*+)*+'?"             # string literal, '' inside, may be unclosed
    r"|‘[^’]*+’?"            # curly single-quoted literal
    r"|“[^”]*+”?"            # curly double-quoted literal
    r"|\"[^\"]*+(?:\"\"[^\"]*+)*+\"?"       # double-quoted name
    r"|`[^`]*+`?"                           # backticked name
    r"|[\p{L}\p{M}\p{N}_$#@]++"             # word or number
    r"|.)"                                  # any other single character
)

# The same tokens without comments: each match is (blanks and comments)(token),
# so comments never become tokens and match lengths still add up to offsets. A
# match may end the text with an empty token (trailing blanks or comments, or an
# unclosed block comment that runs to the end).
CODE_TOKEN_PATTERN = (
    r"(?s)((?:\s++|/\*.*?(?:\*/|\z)|--[^\r\n]*+)*+)("
    r"'[^']*+(?:''[^']*+)*+'?"              # string literal, '' inside, may be unclosed
    r"|‘[^’]*+’?"            # curly single-quoted literal
    r"|“[^”]*+”?"            # curly double-quoted literal
    r"|\"[^\"]*+(?:\"\"[^\"]*+)*+\"?"       # double-quoted name
    r"|`[^`]*+`?"                           # backticked name
    r"|[\p{L}\p{M}\p{N}_$#@]++"             # word or number
    r"|.|\z)"                               # any other single character, or the end
)

WORD_START = r"^[\p{L}\p{M}_$#@]"
NUMBER_START = r"^\p{N}"

# Keywords that can end a select list or a FROM clause in the scope where they appear; see `starts_clause`.
CLAUSE_WORDS = (
    "SELECT", "FROM", "WHERE", "GROUP", "HAVING", "ORDER", "LIMIT", "OFFSET", "FETCH",
    "UNION", "INTERSECT", "EXCEPT", "MINUS", "INSERT", "UPDATE", "DELETE", "MERGE",
    "CREATE", "ALTER", "DROP", "TRUNCATE", "WITH", "SET", "VALUES", "WINDOW", "QUALIFY",
    "INTO", "RETURNING",
)

# Keywords that can begin a statement or query after AS.
STATEMENT_STARTS = ("SELECT", "WITH", "FROM", "INSERT", "UPDATE", "DELETE", "MERGE", "VALUES")

# Words that can follow a table name or a subquery but are never its alias.
NOT_ALIAS = CLAUSE_WORDS + (
    "ON", "USING", "JOIN", "INNER", "LEFT", "RIGHT", "FULL", "CROSS", "OUTER", "NATURAL",
    "AS", "WHEN", "THEN", "ELSE", "END", "CASE", "AND", "OR", "NOT", "IN", "IS", "NULL",
    "LIKE", "BETWEEN", "EXISTS", "DISTINCT", "ALL", "ANY", "BY", "LATERAL", "PIVOT",
    "UNPIVOT", "FOR", "GO", "BEGIN", "COMMIT", "DECLARE", "EXEC", "EXECUTE", "IF",
    "TABLESAMPLE", "OVER", "PARTITION", "ASC", "DESC",
)

JOIN_TYPES = ("LEFT", "RIGHT", "FULL", "INNER", "CROSS")


def token_kind(tok: Column) -> Column:
    """comment, lit (quoted text), qid (quoted name), word, num or punct."""
    two = F.substring(tok, 1, 2)
    one = F.substring(tok, 1, 1)
    return (F.when((two == "/*") | (two == "--"), F.lit("comment"))
            .when(one.isin("'", "‘", "“"), F.lit("lit"))
            .when(one.isin('"', "`"), F.lit("qid"))
            .when(one.rlike(WORD_START), F.lit("word"))
            .when(one.rlike(NUMBER_START), F.lit("num"))
            .otherwise(F.lit("punct")))


def unquote(tok: Column) -> Column:
    """A name without its quotes; doubled quotes inside stand for one."""
    one = F.substring(tok, 1, 1)
    dq = F.regexp_replace(F.regexp_replace(tok, r'^"|"$', ""), '""', '"')
    bq = F.regexp_replace(tok, r"^`|`$", "")
    return F.when(one == '"', dq).when(one == "`", bq).otherwise(tok)


def collapse(text: Column) -> Column:
    """Trim and turn every whitespace run into one space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def span(text: Column, start: Column, end: Column) -> Column:
    """text[start:end] with 0-based, end-exclusive character offsets."""
    return text.substr(start + 1, end - start)


def is_name(kind: Column, up: Column) -> Column:
    """A word that is not a reserved word, or a quoted name."""
    return ((kind == "word") & ~up.isin(*NOT_ALIAS)) | (kind == "qid")


SEP = "\x01"  # parts the tokens of a context; see `_context`
_ANY = f"[^{SEP}]*+{SEP}"
_NAME = f"[\\p{{L}}_$#@\"`][^{SEP}]*+{SEP}"


def _words(words: str) -> str:
    return f"(?:{'|'.join(words.split())}){SEP}"


# Tokens that must be followed by a value or a name, so that no clause can start there.
_OPERAND_FOLLOWS = (f"(?:(?:SELECT|DISTINCT|ALL|AND|OR|NOT|WHEN|THEN|ELSE|CASE|BY|LIKE|BETWEEN|IN|IS)|[-,(\\[=<>+/%|&^!~:]){SEP}")

# Over a keyword's context: the two tokens before it, the word, and the three after it. What stands around
# a word decides whether it starts a clause, or is a name or part of a longer phrase.
CLAUSE_CONTEXT = "(?i)^" + "".join([
    f"(?!{_ANY}\\.{SEP})", f"(?!{_ANY * 3}\\.{SEP}{_NAME})",               # beside a dot it is a name
    f"(?!{_ANY}AS{SEP}(?!{_words(' '.join(STATEMENT_STARTS))}))",            # also after AS, which a statement may follow, though
    f"(?!(?:IS|NOT){SEP}DISTINCT{SEP}FROM{SEP})",
    _ANY, "(?:", "|".join([
        f"{_ANY}(?:{_words('SELECT FROM WHERE HAVING')}|{_ANY}{SEP})",      # always, and any keyword at the text's end
        f"{_ANY}{_words('GROUP ORDER')}BY{SEP}",
        f"{_ANY}WITH{SEP}(?:RECURSIVE{SEP}|{_NAME}(?:\\(|AS{SEP}(?:\\(|MATERIALIZED|NOT){SEP}))",
        f"(?:\\({SEP}|(?!{_OPERAND_FOLLOWS}){_ANY})VALUES{SEP}\\({SEP}",
        f"(?!{_OPERAND_FOLLOWS}){_ANY}(?:" + "|".join([
            f"{_words('UNION INTERSECT EXCEPT MINUS')}(?:{_words('SELECT ALL DISTINCT VALUES WITH FROM TABLE')}"
            f"|\\({SEP}(?:SELECT|WITH|VALUES|\\(){SEP})",
            f"{_words('LIMIT OFFSET')}(?![,)]|{_words('AS FROM')}|{SEP})",
            f"FETCH{SEP}{_words('FIRST NEXT')}",
            f"WINDOW{SEP}{_NAME}AS{SEP}\\({SEP}",
            f"DELETE{SEP}(?!AS{SEP}){_NAME}",
            f"{_words('QUALIFY RETURNING')}[*(]",
            f"{_words('INSERT UPDATE MERGE CREATE ALTER DROP TRUNCATE SET INTO QUALIFY RETURNING')}(?!{_words('AS FROM')}){_NAME}",
        ]) + ")",
    ]), ")"])

# A name, with or without an alias, up to a JOIN.
JOIN_CONTEXT = f"(?i)^(?:(?!{_words('JOIN INNER LEFT RIGHT FULL CROSS NATURAL')})(?:{_NAME}|\\.{SEP}))*+{_words('JOIN INNER LEFT RIGHT FULL CROSS NATURAL')}"


def _context(*columns: str) -> Column:
    return F.concat(*[F.concat(F.coalesce(c, F.lit("")), F.lit(SEP)) for c in columns])


def starts_clause() -> Column:
    """Whether a token is a keyword that starts a clause or a statement at its place.

    Most of these words can also be names or part of a longer phrase (`WITHIN GROUP (...)`, `timestamp
    WITH time zone`, a column called offset), so the tokens around the word decide.
    """
    return F.col("up").isin(*CLAUSE_WORDS) & (F.col("kind") == "word") & _context("p2", "p1u", "up", "n1", "n2", "n3").rlike(CLAUSE_CONTEXT)


def join_follows(first: int) -> Column:
    """Whether a name, with or without an alias, runs from the following token `first` to a JOIN."""
    return _context(*[f"n{i}" for i in range(first, 7)]).rlike(JOIN_CONTEXT)


# A statement in parts, each (blanks and comments)(text in quotes, a quoted name, other text).
_TEMPLATE_PARTS = (
    r"(?sU)((?:\s++|/\*.*?(?:\*/|\z)|--[^\r\n]*+)*+)("
    r"'[^']*+(?:''[^']*+)*+'?|‘[^’]*+(?:’’[^’]*+)*+’?|“[^”]*+(?:””[^”]*+)*+”?"
    r"|\"[^\"]*+(?:\"\"[^\"]*+)*+\"?|`[^`]*+`?"
    r"|[^\s'\"`‘“/-]++|.|\z)"
)
_NUMBER = r"(?<![\p{L}\p{N}_])[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_])"


def statement_template(sql: Column) -> Column:
    """A statement without what differs between its runs.

    Text in quotes and numbers become ?, comments and white space one blank, and letters lower case; quoted
    names stay as they are. Blanks around it and semicolons at its end are removed.
    """
    parts = F.arrays_zip(*[F.regexp_extract_all(sql, F.lit(_TEMPLATE_PARTS), F.lit(i)).alias(name) for i, name in ((1, "gap"), (2, "text"))])

    def shown(part: Column) -> Column:
        first = F.substring(part["text"], 1, 1)
        text = (F.when(first.isin("'", "‘", "“"), F.lit("?")).when(first.isin('"', "`"), part["text"])
                .otherwise(F.lower(F.regexp_replace(part["text"], _NUMBER, "?"))))
        return F.concat(F.when(part["gap"] == "", "").otherwise(" "), text)

    return F.regexp_replace(F.array_join(F.transform(parts, shown), ""), r"^ +|[ ;]+$", "")
