"""Plain-Python versions of the jobs, written from the rules rather than from the library.

They run on small pandas tables and serve as the expected results of tests.
"""

import json
import re

COMPOUND_NS = "http://rdf.ncbi.nlm.nih.gov/pubchem/compound/"
INCHIKEY_NS = "http://rdf.ncbi.nlm.nih.gov/pubchem/inchikey/"
SIO_000011 = "http://semanticscience.org/resource/SIO_000011"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD = "http://www.w3.org/2001/XMLSchema#"

_ESC = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def unescape(s):
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\":
            out.append(c)
            i += 1
            continue
        n = s[i + 1]
        if n == "u":
            out.append(chr(int(s[i + 2:i + 6], 16)))
            i += 6
        elif n == "U":
            out.append(chr(int(s[i + 2:i + 10], 16)))
            i += 10
        else:
            out.append(_ESC[n])
            i += 2
    text = "".join(out)
    return text.encode("utf-16", "surrogatepass").decode("utf-16")


# ---------------------------------------------------------------- N-Triples

_IRI = r'<((?:[^\x00-\x20<>"{}|^`\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*)>'
_BN = r"(_:[A-Za-z0-9_](?:[A-Za-z0-9_.\-]*[A-Za-z0-9_\-])?)"
_LIT = r'"((?:[^"\\\n\r]|\\[tbnrf"\'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*)"(?:@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)|\^\^' + _IRI + r")?"
_NT = re.compile(
    r"[ \t]*(?:" + _IRI + "|" + _BN + r")[ \t]*" + _IRI + r"[ \t]*(?:" + _IRI + "|" + _BN + "|" + _LIT + r")[ \t]*\.[ \t]*(?:#[^\r\n]*)?\r?"
)
_BLANK = re.compile(r"[ \t]*(?:#[^\n]*)?\r?")


def parse_nt_line(line):
    """(s, p, o, o_kind, o_datatype, o_lang), 'blank', or None for a bad line."""
    m = _NT.fullmatch(line)
    if m:
        g = m.groups()
        s = g[0] if g[0] is not None else g[1]
        p = g[2]
        if g[3] is not None:
            return (s, p, g[3], "iri", None, None)
        if g[4] is not None:
            return (s, p, g[4], "bnode", None, None)
        return (s, p, unescape(g[5]), "literal", g[7], g[6])
    if _BLANK.fullmatch(line):
        return "blank"
    return None


# ---------------------------------------------------------------- Turtle (line-oriented subset)

_TOK = re.compile(
    r'<[^<>"{}|^`\\\x00-\x20]*>'
    r'|"(?:[^"\\\n\r]|\\.)*"(?:@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*|\^\^(?:<[^>]*>|[A-Za-z][\w.\-]*:[\w:.\-]*|:[\w:.\-]*))?'
    r"|_:[\w][\w.\-]*"
    r"|[A-Za-z][\w.\-]*?:[\w:\-]*(?:\.[\w:\-]+)*|:[\w:\-]*(?:\.[\w:\-]+)*"
    r"|[.;,]|#.*|\S+"
)
_DIRECTIVE = re.compile(r"\s*@prefix\s+([A-Za-z][\w.\-]*)?:\s*<([^>]*)>\s*\.\s*|\s*(?i:PREFIX)\s+([A-Za-z][\w.\-]*)?:\s*<([^>]*)>\s*")


def parse_turtle_file(lines):
    """Triples of one file given its lines in order; None when the file is invalid."""
    prefixes = {}
    out = []
    state, subj, verb = "start", None, None
    for line in lines:
        d = _DIRECTIVE.fullmatch(line)
        if d:
            if state not in ("start", "dot"):
                return None
            label = d.group(1) if d.group(2) is not None else d.group(3)
            prefixes[label or ""] = d.group(2) if d.group(2) is not None else d.group(4)
            continue
        if re.match(r"\s*(@|(?i:base)\s)", line):
            return None
        for tok in _TOK.findall(line):
            if tok.startswith("#"):
                break
            if tok in (".", ";", ","):
                if tok == "." and state not in ("obj", "semi"):
                    return None
                if tok == ";" and state not in ("obj", "semi"):
                    return None
                if tok == "," and state != "obj":
                    return None
                state = {".": "dot", ";": "semi", ",": "comma"}[tok]
                continue
            term = _term(tok, prefixes)
            if term is None:
                return None
            if state in ("start", "dot"):
                if term[1] == "literal" or tok == "a":
                    return None
                subj, state = term[0], "subj"
            elif state in ("subj", "semi"):
                if term[1] != "iri":
                    return None
                verb, state = term[0], "verb"
            elif state in ("verb", "comma"):
                if tok == "a":
                    return None
                out.append((subj, verb) + term)
                state = "obj"
            else:
                return None
    if state not in ("start", "dot"):
        return None
    return out


def _term(tok, prefixes):
    if tok == "a":
        return (RDF_TYPE, "iri", None, None)
    if tok.startswith("<"):
        return (tok[1:-1], "iri", None, None)
    if tok.startswith("_:"):
        return (tok, "bnode", None, None)
    if tok.startswith('"'):
        m = re.fullmatch(r'"(.*)"(?:@(.+)|\^\^(?:<(.*)>|(.*)))?', tok)
        if not m:
            return None
        dt = m.group(3)
        if m.group(4):
            dt = _expand(m.group(4), prefixes)
            if dt is None:
                return None
        return (unescape(m.group(1)), "literal", dt if m.group(2) is None else None, m.group(2))
    if tok in ("true", "false"):
        return (tok, "literal", XSD + "boolean", None)
    if re.fullmatch(r"[+-]?[0-9]+", tok):
        return (tok, "literal", XSD + "integer", None)
    if ":" in tok:
        iri = _expand(tok, prefixes)
        return None if iri is None else (iri, "iri", None, None)
    return None


def _expand(pname, prefixes):
    label, local = pname.split(":", 1)
    if label not in prefixes:
        return None
    return prefixes[label] + local


def scan_turtle(line_rows):
    """Triples of all valid files: rows (file_path, s, p, o, o_kind, o_datatype, o_lang)."""
    files = {}
    for path, no, line in sorted(line_rows, key=lambda r: (r[0], r[1])):
        files.setdefault(path, []).append(line)
    out, bad = [], []
    for path, lines in files.items():
        triples = parse_turtle_file(lines)
        if triples is None:
            bad.append(path)
            continue
        out.extend((path,) + t for t in triples)
    return out, bad


# ---------------------------------------------------------------- service answers

def valid_json(body):
    if body is None:
        return False
    try:
        json.loads(body, parse_int=str, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return False
    return True


def _render(v):
    if isinstance(v, str):
        return v
    return json.dumps(v)


def direct_parent(body):
    return class_id(body, "direct_parent")


def class_id(body, member):
    doc = json.loads(body, parse_int=str)
    if not isinstance(doc, dict):
        return None
    d = doc.get(member)
    if not isinstance(d, dict) or d.get("chemont_id") is None:
        return None
    return _render(d["chemont_id"])


def alternative_parents(body):
    doc = json.loads(body, parse_int=str)
    if not isinstance(doc, dict):
        return None
    a = doc.get("alternative_parents")
    if not isinstance(a, list):
        return None
    out = []
    for x in a:
        if not isinstance(x, dict) or x.get("chemont_id") is None:
            return None
        out.append(_render(x["chemont_id"]))
    return out


def lookup(keys, exchanges, max_attempts=11):
    """{key: (status, attempts, body)} by replaying the recorded exchanges one attempt at a time."""
    best = {}
    for ex_id, key, attempt, at, status, body in exchanges:
        k = (key, attempt)
        rank = (at, ex_id)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, status, body)
    out = {}
    for key in keys:
        result = ("failed", max_attempts, None)
        for n in range(1, max_attempts + 1):
            ans = best.get((key, n))
            status, body = (ans[1], ans[2]) if ans else (None, None)
            if status == 200 and valid_json(body):
                result = ("ok", n, body)
                break
            if status == 404 or (body is not None and (":404" in body or "public/404.html" in body)):
                result = ("not_found", n, None)
                break
        out[key] = result
    return out
