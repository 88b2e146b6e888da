"""A dict-based row type and aggregation helpers for computing expected results."""

from collections import Counter, defaultdict
from operator import itemgetter


class Row(dict):
    __getattr__ = dict.__getitem__

    def pick(self, names="", /, **extra_columns):
        return Row({name: self[name] for name in names.split()}, **extra_columns)

    def plus(self, **extra_columns):
        return Row(self, **extra_columns)


def group_by(rows, key):
    key = itemgetter(*key.split()) if isinstance(key, str) else key
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct(values):
    return sorted({value for value in values if value is not None})


def count_distinct(rows, column):
    return len(distinct(row[column] for row in rows))


def rank_by_frequency(values):
    """Return (value, count) pairs sorted by descending count, then ascending value."""
    return sorted(Counter(values).items(), key=lambda pair: (-pair[1], pair[0]))


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def pct(numerator, denominator):
    return 100 * numerator / denominator if denominator else None


def nulls_last_key(value):
    return (value is None, value or "")


def components(groups_by_member):
    """Yield connected components of members linked by shared groups, using breadth-first search."""
    members_by_group = defaultdict(set)
    for member, groups in groups_by_member.items():
        for group in groups:
            members_by_group[group].add(member)
    unvisited = set(groups_by_member)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            for group in groups_by_member[member]:
                neighbours = members_by_group.pop(group, set()) & unvisited
                unvisited -= neighbours
                component += neighbours
        yield set(component)
