"""Character-by-character reference parser for malformed CSV. The parallel reader must produce the same results."""


def parse_records(text):
    """Return (first line number, line count, text, cells) for each data record. Cells are None if it is malformed."""
    lines = text.removesuffix("\n").split("\n")
    header = _cells(lines[:1], 0)[0]
    n_columns = len(header) if header and len(set(header)) == len(header) else None
    records, start = [], 1
    while start < len(lines):
        cells, n_lines = _cells(lines, start)
        if cells is None or len(cells) != n_columns:
            cells, n_lines = None, 1
        records.append(
            (
                start + 1,
                n_lines,
                "\n".join(lines[start : start + n_lines]).removesuffix("\r"),
                cells,
            )
        )
        start += n_lines
    return records


def _cells(lines, start):
    cells, state = [""], "start"
    for line_index in range(start, len(lines)):
        for position, character in enumerate(lines[line_index]):
            if state == "quoted":
                state = "closed" if character == '"' else state
                cells[-1] += character.strip('"')
            elif character == "\r" and position == len(lines[line_index]) - 1:
                break
            elif character == ",":
                cells, state = [*cells, ""], "start"
            elif character == '"' and state != "plain":
                cells[-1] += '"' if state == "closed" else ""
                state = "quoted"
            elif state == "closed" or character == "\r":
                return None, 1
            else:
                cells[-1] += character
                state = "plain"
        if state != "quoted":
            return (
                (None, 1)
                if lines[start] in ("", "\r")
                else (cells, line_index - start + 1)
            )
    return None, 1
