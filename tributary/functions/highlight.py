"""Wrap matched words of an original text in ``<em>`` tags.

The text is cut with the standard token pattern (the same expression the index uses); a
token is marked when its analyzed terms meet the query terms.  Everything between tokens
is copied unchanged, so removing the tags gives the text back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import regex

from tributary.functions.text import STANDARD_TOKEN

_TOKEN = regex.compile(STANDARD_TOKEN)


def highlight_text(text: str | None, query_terms: Iterable[str], analyze: Callable[[str], list[str]],
                   pre: str = "<em>", post: str = "</em>") -> str | None:
    if text is None:
        return None
    wanted = set(query_terms)
    out: list[str] = []
    last = 0
    for m in _TOKEN.finditer(text):
        out.append(text[last:m.start()])
        token = m.group(0)
        if wanted.intersection(analyze(token.lower())):
            out.append(pre + token + post)
        else:
            out.append(token)
        last = m.end()
    out.append(text[last:])
    return "".join(out)
