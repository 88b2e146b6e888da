"""Pure-Python reference implementations of the text cleaning and extraction rules."""

import html
import re

INTERNAL_DOMAIN = "internal.example"
# Patterns for quoted header fields and legal boilerplate.
HEADER_PATTERN = re.compile(r"(from|to|sent|date|subject|cc|bcc):", re.I)
DISCLAIMER_PATTERNS = [
    "This email.*?confidential.*?intended recipient",
    "CONFIDENTIALITY NOTICE:",
    "This message.*?confidential",
    "If you are not the intended recipient",
    "Please consider the environment before printing this email",
]
# Patterns for shipment identifiers (keyed by pattern number) and email addresses.
IDENTIFIER_PATTERNS = {
    1: r"\b\d{8,12}\b",
    2: r"\b[A-Z]{2,4}-?\d{6,10}\b",
    3: r"REF(?:ERENCE)?[:\s#]*([A-Z0-9]{6,12})",
    4: r"(?:LOAD|LID)[:\s#]*([A-Z0-9]{6,12})",
    5: r"(?:ORDER|ORD)[:\s#]*([A-Z0-9]{6,12})",
    6: r"(?:SHIPMENT|SHIP)[:\s#]*([A-Z0-9]{6,12})",
    7: r"\b(?:BRK|L)[:\-\s]?([A-Z0-9]+)\b",
    8: r"\b(\d{6,7})\b",
    9: r"#\s*(\d{6,12})\b",
}
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"


def tokenize_html(body):
    """Yield (text fragment, name of the following tag) pairs in document order."""

    def find_match_end(pattern, start):
        match = re.compile(pattern, re.I).search(body, start)
        return match.end() if match else len(body)

    pos = 0
    while tag_match := re.compile(r"<(?=[A-Za-z/!?])(/?)([^\s/>]*)", re.A).search(
        body, pos
    ):
        name = tag_match[2].lower()
        yield body[pos : tag_match.start()], name
        if body.startswith("<!--", tag_match.start()):
            pos = find_match_end("-->", tag_match.start() + 4)
            continue
        pos = find_match_end(">", tag_match.start())
        if name in ("script", "style", "head") and not tag_match[1]:
            pos = find_match_end(
                ">", find_match_end(rf"</{name}(?![^ \t\r\n\f/>])", pos)
            )
    yield body[pos:], ""


def flat_body(body):
    fragments = [
        html.unescape(fragment).strip()
        for fragment, _ in tokenize_html((body or "").replace("\n", ""))
    ]
    text = " ".join(fragment for fragment in fragments if fragment)
    if HEADER_PATTERN.match(text):
        return ""
    for disclaimer in DISCLAIMER_PATTERNS:
        text = re.sub(disclaimer + r".*?[\r\n]+", "", text, flags=re.I | re.S)
    return " ".join(text.split())


def parse_structured_body(body):
    """Return the cleaned text, the header line count and the disclaimer line count."""
    break_tags = ("br", "p", "div", "tr", "li", "hr", "blockquote")
    text = "".join(
        fragment + ("\n" if tag in break_tags else " ")
        for fragment, tag in tokenize_html(body or "")
    )
    lines = [" ".join(line.split()) for line in re.split("[\r\n]", html.unescape(text))]
    body_lines = [line for line in lines if not HEADER_PATTERN.match(line)]
    clean_lines = [
        line
        for line in body_lines
        if not re.search("|".join(DISCLAIMER_PATTERNS), line, re.I)
    ]
    return (
        "\n".join(filter(None, clean_lines)),
        len(lines) - len(body_lines),
        len(body_lines) - len(clean_lines),
    )


def extract_subject_identifiers(subject):
    upper_subject = (subject or "").replace("\n", "").upper()
    return {
        pattern_no: set(re.findall(pattern, upper_subject))
        for pattern_no, pattern in IDENTIFIER_PATTERNS.items()
    }


def extract_body_identifiers(clean_body):
    return {
        pattern_no: {
            x
            for x in re.findall(pattern, clean_body.upper())
            if len(x) > 1 and not x.isalpha()
        }
        for pattern_no, pattern in IDENTIFIER_PATTERNS.items()
        if pattern_no != 8
    }


def merged(ids_by_pattern):
    return sorted(set().union(*ids_by_pattern.values()))


def domain(address):
    return address.split("@", 1)[-1]


def is_internal(address):
    return domain(address).lower() == INTERNAL_DOMAIN


def is_outside_domain(name):
    return name != "" and name.strip().lower() != INTERNAL_DOMAIN


def extract_external_addresses(*texts):
    addresses = [
        address.lower()
        for text in texts
        for address in re.findall(EMAIL_PATTERN, text or "")
    ]
    return [
        address for address in addresses if not address.endswith("@" + INTERNAL_DOMAIN)
    ]
