"""Simple, unoptimised reference implementations of library logic that SQL cannot express."""

import hashlib
import re
from html.parser import HTMLParser

import numpy as np

PERCENTAGE_CLASSES = (
    "p-2 pl-3 text-xs md:text-sm text-gray-700 font-semibold col-span-3 sm:col-span-2"
)
DESCRIPTION_CLASSES = "text-xs font-thin text-gray-500"


class _Node:
    def __init__(self, tag="", attributes=()):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.children = []

    def find(self, tag, classes=""):
        for child in self.children:
            if isinstance(child, _Node):
                child_classes = (child.attributes.get("class") or "").split()
                if child.tag == tag and set(classes.split()) <= set(child_classes):
                    yield child
                yield from child.find(tag, classes)

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)


class _TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [_Node()]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(_Node(tag, attrs))
        self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def listing_items(html: str) -> list[dict]:
    def get_first_text(nodes):
        return next((node.text().strip() for node in nodes), None)

    return [
        {
            "link": next((a.attributes.get("href") for a in item.find("a")), None),
            "link_name": get_first_text(item.find("a")),
            "short_description": get_first_text(item.find("p", DESCRIPTION_CLASSES)),
            "percentage": get_first_text(item.find("div", PERCENTAGE_CLASSES)),
        }
        for item in _TreeBuilder(html).path[0].find("div", "item")
    ]


def find_first_external_link(html: str | None, page_url: str) -> str:
    def get_host(url):
        return re.split("[/?#:]", url.partition("//")[2])[0].lower()

    for anchor in _TreeBuilder(html or "").path[0].find("a"):
        href = (anchor.attributes.get("href") or "").strip(" \t\n\v\f\r")
        if href.lower().startswith(("http://", "https://")) and get_host(
            href
        ) != get_host(page_url):
            return href
    return ""


def _decode_entity(match: re.Match) -> str:
    name = match[1]
    if not name.startswith("#"):
        return {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "nbsp": "\xa0"}.get(
            name, match[0]
        )
    code = int(name[2:], 16) if name[1] in "xX" else int(name[1:])
    return (
        chr(code) if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF else match[0]
    )


def page_text(html: str | None) -> str | None:
    if html is None:
        return None
    block_tags = "p div br li ul ol tr td th nav title h1 h2 h3 h4 h5 h6".split()

    def replace_tag(match):
        return (
            "\n"
            if re.match(r"</?([^\s/>]*)", match[0], re.A)[1].lower() in block_tags
            else ""
        )

    hidden_pattern = (
        r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    )
    text = re.sub(
        r"<[a-zA-Z/!][^>]*>",
        replace_tag,
        re.sub(hidden_pattern, "", html, flags=re.A | re.I | re.S),
    )
    text = re.sub(r"&([a-z]+|#[0-9]+|#[xX][0-9a-fA-F]+);", _decode_entity, text)
    return "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line.strip()
    )


def bigint(digits: str) -> int | None:
    return int(digits) if -(2**63) <= int(digits) < 2**63 else None


def parse_page_stats(text: str) -> list:
    """Extract the subscriber count, creation date, ranking and six growth strings."""

    def extract_field(label, pattern, convert):
        match = re.search(rf"{label}\s*\n\s*({pattern})", text)
        return convert(match[1]) if match else None

    stats = [
        extract_field("Subscribers", "[0-9]+", bigint),
        extract_field("Created", r"[^\n]+", str.strip),
        extract_field("Ranking", "[0-9]+", bigint),
    ]
    periods_pattern = "".join(
        rf".*?{period}:\s*([^\n]+)" for period in ("Day", "Week", "Month")
    )
    for heading in ("%-?Subscriber Growth per Period", "New Subscribers per Period"):
        match = re.search(heading + periods_pattern, text, re.S)
        stats += (
            [" ".join(value.split()) for value in match.groups()]
            if match
            else [None] * 3
        )
    return stats


def parse_csv(content: str) -> tuple[list[str], list[list[str]], int]:
    """Parse CSV text and return the header, valid records and malformed record count."""
    records, fields, state = [], [""], "line start"
    for token in re.findall(r"\r\n|.", content, re.S) + ["\n"]:
        if state == "quoted":
            state = "after quote" if token == '"' else state
            fields[-1] += "" if token == '"' else token
        elif token == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif token == ",":
            fields, state = [*fields, ""], "cell start"
        elif token in ("\n", "\r\n"):
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        else:
            fields[-1], state = fields[-1] + token, "plain"
    header, *data_records = (records + [[]] if state == "quoted" else records) or [[]]
    valid_records = [record for record in data_records if len(record) == len(header)]
    return header, valid_records, len(data_records) - len(valid_records)


def stub_embedding(text: str, dim: int = 64) -> list[float]:
    embedding = [0.0] * dim
    for word in text.encode().split():
        block, index = divmod(
            1 + int(hashlib.md5(word).hexdigest()[:8], 16) % 50_000, dim
        )
        embedding[index] += -1 if block % 2 else 1
    return embedding


def filter_valid_vectors(rows: list[dict], model_id: str | None = None) -> list[dict]:
    return [
        row
        for row in rows
        if model_id in (None, row["model_id"])
        and len(row["embedding"] or []) == 64
        and np.isfinite(np.array(row["embedding"], dtype=float)).all()
    ]


def to_embedding_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([row["embedding"] for row in rows], dtype=float).reshape(
        len(rows), 64
    )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / np.where(norms > 0, norms, 1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Run k-means++ to convergence with ten seeds and return the lowest cost."""
    costs = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        prev_centroids = None
        while not np.array_equal(prev_centroids, centroids):
            prev_centroids, labels = centroids, squared_distances(
                points, centroids
            ).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)
