"""A slow, obviously-correct scanner for SQL text, used to check the Spark extractors.

It walks one script at a time in plain Python with an explicit stack of scopes,
the way a person would read the text, and produces the same rows as the
DataFrame extractors: comments, table references, CASE columns, CASE branches
and aliased subqueries. Only keyword lists are shared with the library.
"""

from __future__ import annotations

import re
import unicodedata

# The scanner has keywords and rules of its own, so that it can disagree with the library.
CLAUSE_WORDS = set("""select from where group having order limit offset fetch union intersect except minus
    insert update delete merge create alter drop truncate with set values window qualify into
    returning""".upper().split())
JOIN_TYPES = {"LEFT", "RIGHT", "FULL", "INNER", "CROSS"}
NOT_ALIAS = CLAUSE_WORDS | set("""on using join inner left right full cross outer natural as when then else end
    case and or not in is null like between exists distinct all any by lateral pivot unpivot for go begin
    commit declare exec execute if tablesample over partition asc desc""".upper().split())


def _begins_clause(code, i):
    """Whether a word is a keyword at its place, not a name beside a dot or after AS."""
    up = _up(code[i])
    before = _up(code[i - 1]) if i else ""
    after = code[i + 1] if i + 1 < len(code) else ("", "")
    if code[i][0] != "word" or up not in CLAUSE_WORDS or before == ".":
        return False
    if after[1] == "." and i + 2 < len(code) and code[i + 2][0] in ("word", "qid"):
        return False
    if before == "AS" and up not in ("SELECT", "WITH", "FROM", "INSERT", "UPDATE", "DELETE", "MERGE", "VALUES"):
        return False
    if up == "WITH" and after[1] == "(":
        return False
    return not (up == "FROM" and before == "DISTINCT" and i >= 2 and _up(code[i - 2]) in ("IS", "NOT"))

# Words after which a trailing name belongs to the expression, not an alias.
EXPRESSION_WORDS = {"SELECT", "DISTINCT", "ALL", "AND", "OR", "NOT", "WHEN", "THEN", "ELSE",
                    "CASE", "IS", "IN", "LIKE", "BETWEEN", "ON", "BY", "TOP", "AS"}


def _is_word_char(ch: str) -> bool:
    return ch in "_$#@" or unicodedata.category(ch)[0] in "LMN"


def scan(text: str):
    """Tokens as (kind, text, start, end); kinds: comment, lit, qid, word, num, punct."""
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch.isspace():
            i += 1
            continue
        j = i + 1
        if text.startswith("/*", i):
            k = text.find("*/", i + 2)
            j, kind = (n if k < 0 else k + 2), "comment"
        elif text.startswith("--", i):
            while j < n and text[j] not in "\r\n":
                j += 1
            kind = "comment"
        elif ch in "'\"":
            while True:
                k = text.find(ch, j)
                if k < 0:
                    j = n
                    break
                if k + 1 < n and text[k + 1] == ch:
                    j = k + 2
                    continue
                j = k + 1
                break
            kind = "lit" if ch == "'" else "qid"
        elif ch in "‘“`":
            close = {"‘": "’", "“": "”", "`": "`"}[ch]
            k = text.find(close, j)
            j = n if k < 0 else k + 1
            kind = "qid" if ch == "`" else "lit"
        elif _is_word_char(ch):
            while j < n and _is_word_char(text[j]):
                j += 1
            kind = "num" if unicodedata.category(ch)[0] == "N" else "word"
        else:
            kind = "punct"
        out.append((kind, text[i:j], i, j))
        i = j
    return out


def comments(text):
    return [t[1] for t in scan(text or "") if t[0] == "comment"]


def _unquote(tok: str) -> str:
    if tok.startswith('"'):
        return re.sub(r'^"|"$', "", tok).replace('""', '"')
    if tok.startswith("`"):
        return re.sub(r"^`|`$", "", tok)
    return tok


def _up(t):
    return t[1].upper() if t and t[0] == "word" else (t[1] if t else None)


def _is_name(t) -> bool:
    return t is not None and (t[0] == "qid" or (t[0] == "word" and t[1].upper() not in NOT_ALIAS))


def _alias_after(code, k):
    """Alias from the tokens at k, k+1: `AS name` or a bare name."""
    a = code[k] if k < len(code) else None
    b = code[k + 1] if k + 1 < len(code) else None
    if a is not None and _up(a) == "AS" and _is_name(b):
        return _unquote(b[1])
    if _is_name(a):
        return _unquote(a[1])
    return None


class _Scope:
    def __init__(self, open_idx, is_subquery):
        self.open_idx = open_idx
        self.is_subquery = is_subquery
        self.clause = None
        self.has_select = False


def _walk(text):
    """Code tokens and, per token, its scope's clause, whether the scope has had a
    SELECT, and how many enclosing parentheses open with SELECT (a `(` or `)` sits
    in the scope it opens or closes)."""
    code = [t for t in scan(text or "") if t[0] != "comment"]
    stack = [_Scope(None, False)]
    states = []

    def freeze():
        return (stack[-1].clause, stack[-1].has_select, sum(1 for s in stack if s.is_subquery))

    for i, t in enumerate(code):
        up = _up(t)
        if t[1] == "(" and t[0] == "punct":
            nxt = code[i + 1] if i + 1 < len(code) else None
            stack.append(_Scope(i, _up(nxt) == "SELECT"))
        elif t[1] == ")" and t[0] == "punct":
            states.append(freeze())
            if len(stack) > 1:
                stack.pop()
            continue
        elif t[1] == ";" and t[0] == "punct" and len(stack) == 1:
            stack[0] = _Scope(None, False)
        elif _begins_clause(code, i):
            stack[-1].clause = up
            if up == "SELECT":
                stack[-1].has_select = True
        states.append(freeze())
    return code, states


def table_refs(text):
    """(clause, join_type, schema, table, alias, depth) per reference, FROM first then JOIN."""
    code, states = _walk(text)
    found = []
    for i, t in enumerate(code):
        if t[0] not in ("word", "qid") or not _is_name(t) or i == 0:
            continue
        prev = code[i - 1]
        pu = _up(prev)
        clause_here, has_select, depth = states[i]
        after_from = (pu == "FROM" and prev[0] == "word" and has_select
                      and not (i >= 3 and _up(code[i - 2]) == "DISTINCT"
                               and _up(code[i - 3]) in ("IS", "NOT")))
        after_comma = prev[1] == "," and prev[0] == "punct" and clause_here == "FROM" and has_select
        after_join = pu == "JOIN" and prev[0] == "word"
        if not (after_from or after_comma or after_join):
            continue
        qualified = (i + 2 < len(code) and code[i + 1][1] == "." and code[i + 2][0] in ("word", "qid"))
        if qualified:
            schema, table, alias = _unquote(t[1]), _unquote(code[i + 2][1]), _alias_after(code, i + 3)
        else:
            schema, table, alias = None, _unquote(t[1]), _alias_after(code, i + 1)
        join_type = None
        if after_join:
            p2 = _up(code[i - 2]) if i >= 2 else None
            p3 = _up(code[i - 3]) if i >= 3 else None
            if p2 == "OUTER":
                join_type = p3 if p3 in ("LEFT", "RIGHT", "FULL") else None
            elif p2 in JOIN_TYPES:
                join_type = p2
            else:
                join_type = "INNER"
        found.append((after_join, i, "JOIN" if after_join else "FROM", join_type, schema, table,
                      alias, depth))
    found.sort(key=lambda r: (r[0], r[1]))
    return [r[2:] for r in found]


def case_branches(text):
    """(case_no, branch_no, operand, condition, value) per branch of each outermost CASE."""
    text = text or ""
    code = [t for t in scan(text) if t[0] == "word"
            and t[1].upper() in ("CASE", "WHEN", "THEN", "ELSE", "END")]
    depth, cases, current = 0, [], None
    for t in code:
        up = t[1].upper()
        if up == "CASE":
            depth += 1
            if depth == 1:
                current = [t]
                cases.append(current)
                continue
        elif up == "END":
            if depth == 0:
                continue
            depth -= 1
            if depth == 0:
                current.append(t)
                continue
        if depth == 1 and up in ("WHEN", "THEN", "ELSE"):
            current.append(t)

    def cut(a, b):
        return " ".join(text[a:b].split())

    rows = []
    for case_no, ks in enumerate(cases, start=1):
        operand = None
        if len(ks) > 1 and ks[1][1].upper() == "WHEN":
            operand = cut(ks[0][3], ks[1][2]) or None
        branch = 0
        for j, k in enumerate(ks):
            up = k[1].upper()
            nxt = ks[j + 1] if j + 1 < len(ks) else None
            if up == "WHEN":
                branch += 1
                cond = cut(k[3], nxt[2] if nxt else len(text))
                value = None
                if nxt is not None and nxt[1].upper() == "THEN":
                    after = ks[j + 2] if j + 2 < len(ks) else None
                    value = cut(nxt[3], after[2] if after else len(text))
                rows.append((case_no, branch, operand, cond, value))
            elif up == "ELSE":
                branch += 1
                rows.append((case_no, branch, operand, None, cut(k[3], nxt[2] if nxt else len(text))))
    return rows


def subqueries(text):
    """(alias, depth, body) per aliased parenthesized SELECT, by opening position."""
    text = text or ""
    code = [t for t in scan(text) if t[0] != "comment"]
    opened, rows = [], []
    for i, t in enumerate(code):
        if t[0] == "punct" and t[1] == "(":
            nxt = code[i + 1] if i + 1 < len(code) else None
            opened.append((t, _up(nxt) == "SELECT"))
        elif t[0] == "punct" and t[1] == ")" and opened:
            o, is_sub = opened.pop()
            if not is_sub:
                continue
            alias = _alias_after(code, i + 1)
            if alias is None:
                continue
            depth = 1 + sum(1 for _, s in opened if s)
            rows.append((o[2], alias, depth, text[o[3]:t[2]]))
    rows.sort()
    return [r[1:] for r in rows]


def case_columns(text):
    """(name, statement) per select item holding a CASE, in text order."""
    text = text or ""
    code, _ = _walk(text)
    # One frame per open parenthesis (plus the top level); a frame's item is the
    # select item open at that level, as [start offset, index of the token before it].
    frames = [None]
    items = []          # (start offset, end offset, index of its last token, has CASE)

    def close(frame_no, end_off, last_idx):
        item = frames[frame_no]
        if item is not None:
            items.append((item[0], end_off, last_idx, item[2]))
            frames[frame_no] = None

    for i, t in enumerate(code):
        up = _up(t)
        if t[0] == "punct" and t[1] == "(":
            frames.append(None)
        elif t[0] == "punct" and t[1] == ")":
            if len(frames) > 1:
                close(len(frames) - 1, t[2], i - 1)
                frames.pop()
        elif t[0] == "punct" and t[1] == ";" and len(frames) == 1:
            close(0, t[2], i - 1)
        elif _begins_clause(code, i):
            close(len(frames) - 1, t[2], i - 1)
            if up == "SELECT":
                frames[-1] = [t[3], i, False]
        elif t[0] == "punct" and t[1] == "," and frames[-1] is not None:
            close(len(frames) - 1, t[2], i - 1)
            frames[-1] = [t[3], i, False]
        elif t[0] == "word" and up == "CASE":
            for frame in reversed(frames):
                if frame is not None:
                    frame[2] = True
                    break
    while frames:
        close(len(frames) - 1, len(text), len(code) - 1)
        frames.pop()
    rows = []
    for start_off, end_off, last_idx, has_case in sorted(items):
        if not has_case:
            continue
        name = None
        l1 = code[last_idx]
        l2 = code[last_idx - 1]
        if _is_name(l1):
            l2u = _up(l2)
            bare = (l2[1] == ")" or l2u == "END" or l2[0] in ("lit", "num") or l2[0] == "qid"
                    or (l2[0] == "word" and l2u not in EXPRESSION_WORDS and l2u not in CLAUSE_WORDS))
            if l2u == "AS" or bare:
                name = _unquote(l1[1])
        rows.append((name, " ".join(text[start_off:end_off].split())))
    return rows
