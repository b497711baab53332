"""Namespaces, predicates and defaults of the compound-classification job.

These strings must match the public vocabularies exactly; every operator takes
them as overridable arguments.
"""

# Namespaces of the PubChem RDF dumps and the vocabularies they use.
COMPOUND_NS = "http://rdf.ncbi.nlm.nih.gov/pubchem/compound/"
INCHIKEY_NS = "http://rdf.ncbi.nlm.nih.gov/pubchem/inchikey/"
REFERENCE_NS = "http://rdf.ncbi.nlm.nih.gov/pubchem/reference/"
VOID_MANIFEST_NS = "http://rdf.ncbi.nlm.nih.gov/pubchem/void.ttl#"
VOID_NS = "http://rdfs.org/ns/void#"
SIO_NS = "http://semanticscience.org/resource/"
CITO_NS = "http://purl.org/spar/cito/"
FABIO_NS = "http://purl.org/spar/fabio/"
RDF_NS = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD_NS = "http://www.w3.org/2001/XMLSchema#"

# Key-to-compound predicate (current spelling, then the older one).
SIO_IS_ATTRIBUTE_OF = SIO_NS + "SIO_000011"
SIO_IS_ATTRIBUTE_OF_OLD = SIO_NS + "is-attribute-of"
DEFAULT_PAIR_PREDICATES = (SIO_IS_ATTRIBUTE_OF,)

CITO_DISCUSSES = CITO_NS + "discusses"
RDF_TYPE = RDF_NS + "type"
VOID_DATA_DUMP = VOID_NS + "dataDump"

# ChemOnt class ids are written "CHEMONTID:nnnnnnn"; their ontology IRIs
# replace that prefix with the OBO namespace.
CHEMONT_ID_PREFIX = "CHEMONTID:"
CHEMONT_OBO_PREFIX = "http://purl.obolibrary.org/obo/CHEMONTID_"

# Prefix table used to expand prefixed names of the VoID manifest.
MANIFEST_PREFIXES = {"": VOID_MANIFEST_NS, "void": VOID_NS}

# Manifest subjects listing the key shards and the article-type shards.
MANIFEST_INCHIKEY = VOID_MANIFEST_NS + "inchikey"
MANIFEST_REFERENCE = VOID_MANIFEST_NS + "reference"
KEY_SHARD_MARKER = "pc_inchikey2compound"
REFERENCE_SHARD_MARKER = "_type"

# Dataset directories of the release tree.
LINKS_DATASET = "/rdf/forum/DiseaseChem/PMID_CID"
CLASSES_DATASET = "/rdf/forum/DiseaseChem/ClassyFire"
MESH_DATASET = "/rdf/forum/DiseaseChem/MeSH_CID"
VOID_DATASET = "/rdf/pubchem/void"
INCHIKEY_DATASET = "/rdf/pubchem/inchikey"
REFERENCE_DATASET = "/rdf/pubchem/reference"
PUBCHEM_COMPOUND_DATASET = "/rdf/pubchem/compound"
DEFAULT_DATASETS = (
    LINKS_DATASET,
    CLASSES_DATASET,
    MESH_DATASET,
    VOID_DATASET,
    INCHIKEY_DATASET,
    REFERENCE_DATASET,
    PUBCHEM_COMPOUND_DATASET,
)

# Classification web service: one GET per InChIKey.
LOOKUP_URL_TEMPLATE = "http://classyfire.wishartlab.com/entities/{key}.json"
# Text markers of a not-found answer inside a failure message.
NOT_FOUND_MARKERS = (":404", "public/404.html")
# Retry policy: 10 retries (11 attempts), 10 s between attempts.
DEFAULT_RETRIES = 10
DEFAULT_PAUSE_SECONDS = 10

# Output graph names.
DIRECT_GRAPH = "direct_parent"
ALTERNATIVE_GRAPH = "alternative_parents"
JOB_NAME = "compound-class-builder"
