"""Connected components and shortest-path distances computed with breadth-first search."""

from collections import defaultdict


def connected_components(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    rows_by_domain = {}
    for start in sorted(adjacency):
        if start not in rows_by_domain:
            component = _reach(start, adjacency)
            for domain in component:
                rows_by_domain[domain] = {
                    "domain": domain,
                    "group_key": start,
                    "group_size": len(component),
                    "neighbours": len(adjacency[domain]),
                }
    return list(rows_by_domain.values())


def distances_to_malicious(edges, malicious_domains):
    predecessors = defaultdict(set)
    for src, dst in edges:
        predecessors[dst].add(src)
    candidates_by_domain = {domain: [] for edge in edges for domain in edge}
    for target in malicious_domains & candidates_by_domain.keys():
        for domain, distance in _reach(target, predecessors).items():
            candidates_by_domain[domain].append((distance, target))
    nearest = {
        domain: min(candidates, default=(None, None))
        for domain, candidates in candidates_by_domain.items()
    }
    return [
        {"domain": domain, "distance": distance, "nearest_malicious": target}
        for domain, (distance, target) in nearest.items()
    ]


def _reach(start, adjacency):
    distances, queue = {start: 0}, [start]
    for domain in queue:
        for neighbour in adjacency[domain] - distances.keys():
            distances[neighbour] = distances[domain] + 1
            queue.append(neighbour)
    return distances
