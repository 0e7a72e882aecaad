"""Brute-force dominance counts in plain Python, the definition the tests compare with."""


def dominates(d, q, mode):
    if mode == "strict":
        return all(a > b for a, b in zip(d, q))
    ge = all(a >= b for a, b in zip(d, q))
    if mode == "weak":
        return ge
    return ge and tuple(d) != tuple(q)


def counts(points, mode="pareto", data=None):
    data = points if data is None else data
    return [sum(1 for d in data if dominates(d, q, mode)) for q in points]
