"""A plain character scanner for list literals of quoted strings, used as the
brute-force check of the JVM-side parser."""

ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


def parse(text):
    """Items of ``['a', "b"]``, or None when the text is not such a list."""
    if text is None:
        return None
    s, i, n = text, 0, len(text)

    def ws(i):
        while i < n and s[i].isspace():
            i += 1
        return i

    i = ws(i)
    if i >= n or s[i] != "[":
        return None
    i = ws(i + 1)
    items = []
    if i < n and s[i] == "]":
        return items if ws(i + 1) == n else None
    while True:
        if i >= n or s[i] not in "'\"":
            return None
        q, i, buf = s[i], i + 1, []
        while i < n and s[i] != q:
            if s[i] == "\\" and i + 1 < n:
                buf.append(ESCAPES.get(s[i + 1], s[i + 1]))
                i += 2
            else:
                buf.append(s[i])
                i += 1
        if i >= n:
            return None
        items.append("".join(buf))
        i = ws(i + 1)
        if i < n and s[i] == ",":
            i = ws(i + 1)
            continue
        if i < n and s[i] == "]":
            return items if ws(i + 1) == n else None
        return None
