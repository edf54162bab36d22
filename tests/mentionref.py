"""Brute-force Python version of the dictionary mention extraction, used to
check the Spark plan."""

import regex

WORD = regex.compile(r"[\p{L}\p{N}]+")


def words(text):
    return WORD.findall(text.lower()) if text else []


def dictionary(alias_rows):
    """{word tuple: (alias, game)}; aliases with equal words keep the smallest."""
    out = {}
    for alias, game in alias_rows:
        key = tuple(words(alias))
        if key and (key not in out or (alias, game) < out[key]):
            out[key] = (alias, game)
    return out


def extract(text, table):
    toks = words(text)
    longest = max((len(k) for k in table), default=0)
    found, i = [], 0
    while i < len(toks):
        for n in range(min(longest, len(toks) - i), 0, -1):
            hit = table.get(tuple(toks[i:i + n]))
            if hit:
                found.append(hit)
                i += n
                break
        else:
            i += 1
    return found


def blank(text):
    return text is None or text.strip() == ""
