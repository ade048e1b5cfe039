"""Generate a small set of input tables containing edge-case rows.

All data is synthetic, including the credentials in URLs and the corrupted bytes.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linksieve.settings import read_label_words
from linksieve.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 5, 31, 12, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")
WORD_BY_LABEL = {label: word for word, label in read_label_words().items()}
HOT_URL = "https://hot.pages.test/login"

SUFFIX_RULES = "test xa co.xa *.xc !www.xc *.town.xg !city.town.xg pvt.k12.north.xe a.*.xm прим".split()
WATCHLISTS = {
    "tld": ["test", "test", "xa"],
    "legacy_tld": ["co.xa"],
    "shortener": ["t.xa", "t.xa", "lnk.test", "go.lnk.test", "Snip.test", "a+b.test"],
}

SCHEMES = ["", "https://"] * 2 + [
    "http://",
    "HTTP://",
    "Https://",
    "ftp://",
    " http://",
    "//",
    "http://www.",
    "WWW.",
]
USERINFO_PREFIXES = ["", "", "", "", "", "user@", "user:secret@", "a@b@"]
HOSTS = [
    "shop.test",
    "SHOP.test",
    "www.shop.test",
    "a..b.shop.test.",
    "bank-of.co.xa",
    "co.xa",
    "test",
    ".test",
    "",
    " shop.test ",
    "xc",
    "one.xc",
    "two.one.xc",
    "www.xc",
    "a.www.xc",
    "x.y.town.xg",
    "city.town.xg",
    "town.xg",
    "b.a.c.xm",
    "s.pvt.k12.north.xe",
    "k12.north.xe",
    "Вход.пример.ПРИМ",
    "t.xa",
    "T.xa",
    "chat.xa",
    "go.lnk.test",
    "Snip.test",
    "a+b.test",
    "10.0.0.1",
    "999.1.1.1",
    "01.2.3.4",
    "١.٢.٣.٤",
    "[2001:DB8::1]",
    "[::ffff:1.2.3.4]",
    "[fe80::1%Eth0]",
    "[1.2.3.4]",
    "[broken.test",
    "broken[.]test",
    "broken].test",
    "A%41B.Test",
    "https-a_very-long-domain-name.test",
    "unknown.zz",
]
PORTS = ["", "", "", "", ":80", ":443", ":8443", ":0", ":99999", ":", ":x", ":000443"]
URL_SUFFIXES = [
    "",
    "",
    "/",
    "//",
    "/a",
    "/a//b/",
    "/x;y/b;p=1?q=1;2#f",
    "?a=1&&b=%2F%zz",
    "#",
    "#a?b",
    "/😀²1",
    "/٣٤٥٦",
    "/a b\xa0",
    "/LOGIN/aaa-bbb_c.d",
    '/q,"x"!*$~+\\',
    "/t\tu\nv//w\r\n",
    "/go?u=http://1.2.3.4/",
    "/paypal_x-1/signup/free",
    "/bit.ly",
]
STANDALONE_URLS = [
    "",
    " \t",
    "\xa0",
    "https://",
    "http://www./",
    "shop.test/" + "ab1/" * 1500,
]
DOMAINS = "shop.test SHOP.TEST pages.test bank-of.co.xa two.one.xc 10.0.0.1 t.xa unknown.zz user".split()

PAGE_FRAGMENTS = [
    "<title>Hi</title>",
    "<TITLE lang='a>b'> &nbsp;a &amp; b&#8211;&#x41;&copy1 &nope; &#32;</TITLE>",
    "<title></title>",
    "<title>  </title>",
    "<title>&#133;&#0;&#x1F600;&nvlt;&#99999999999;&notit;</title>",
    "<!-- <title>old</title><a href=x> -->",
    "<a href>",
    "<A\nHREF = '/'>x</A>",
    "<a name=x data-href=y>",
    '<a title="href=x > <img>">',
    "<abbr><article>",
    "<a/>",
    "<img src=x/>",
    "<IMG>",
    "<iframe src='<a>'></iframe>",
    '<script>if(1<2)w("<a href=x><img></p>")</script>',
    "<script src=a></SCRIPT >",
    "<style>a>b{} /* <img> */</style>",
    "<link rel='Shortcut ICON'>",
    "<link rel=icon>",
    '<link rel="stylesheet" href="icon.css">',
    "<link rel=a rel=icon>",
    "<input type=text>",
    "<input type='password'/>",
    '<input type="PASSWORD">',
    "<input data-type=text>",
    "<input type=hidden type=text>",
    "<input type=text/>",
    "<input type>",
    '<INPUT value="a>b" TYPE = "submit">',
    "<button>",
    "<button type=submit>",
    "<input type=textarea>",
    "1 < 2 <3",
    "<!DOCTYPE html>",
    "<p>plain</p>",
    "<p class=error>fine</p>",
    "<b>not</b> found",
    "<p>not&nbsp;found &#404;</p>",
    "<!-- &#101;rror -->",
]
ERROR_PAGE_FRAGMENTS = [
    "<p>Not Found</p>",
    "<p>t&#69;rror</p>",
    "<!-- 404 -->",
    "<script>onError()</script>",
    "<style>.error{}</style>",
]

HEADERS = [
    *(
        ("Content-Length", value)
        for value in ("12", " +7\xa0", "-1", "1.0", "9" * 20, "١٢", "", None)
    ),
    *(
        ("set-cookie", value)
        for value in (
            "a=1",
            "a=1; HttpOnly",
            "a=1; httponly; Secure",
            "mode=insecure",
            None,
        )
    ),
    *(
        (name, "1")
        for name in (
            "Strict-Transport-Security",
            "X-Frame-Options",
            "Feature-Policy",
            "Referrer-Policy",
        )
    ),
    *(
        (name, "")
        for name in (
            "Content-Security-Policy-Report-Only",
            "content-security-policy",
            None,
        )
    ),
    *((name, None) for name in ("X-XSS-Protection", "X-Content-Type-Options")),
    ("CONTENT-TYPE", "application/json"),
    None,
]
ERROR_KINDS = [
    "timeout",
    "connection",
    "certificate",
    "http",
    "too_many_redirects",
    "unexpected",
    "",
]
CERT_EXPIRY_DATES = [
    "Jun  1 00:30:00 2025 GMT",
    "Jun 01 00:00:00 2025 GMT",
    "Jul 5 12:00:00 2026 GMT",
    "Feb 30 00:00:00 2026 GMT",
    "Foo 10 00:00:00 2026 GMT",
    "Jul 10 24:00:00 2026 GMT",
    "20260101000000Z",
    "",
    None,
]

UPLOADS = {
    "first.csv": [
        b"",
        b"\xff",
        b'\xef\xbb\xbf"label",URL,URL',
        b'1,"a,""b""\nc",x',
        b"NA,None",
        b'"",\\',
        b"",
        b"0",
    ],
    "second.csv": [
        b"url,note,type",
        b'"null",,malicious',
        b"a\xe9\xf0\x9f.\xed\xa0\x80t\xef\xbf\xbd\xc3\xa9,,x",
        b",",
    ],
    "padded.csv": [b"label,URL", b"1, a ,b,c", b" "],
    "both.csv": [b"url,type,URL,label", b"a,b,c,d", b"a,b,c,d"],
    "no_urls.csv": [b"note,url", b"x,NaN", b"y"],
    "other.csv": [b"link,label", b"a,1"],
    "header_only.csv": [b"url,type"],
    "blank.csv": [b"", b"\xfe"],
    "plain.txt": [b"url,type", b"a,b"],
}


def write_tables(folder, tables):
    """Write all input tables as Parquet; those missing from ``tables`` are empty. Requires an active SparkSession."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def combine_tables(base_folder, generated_folder, output_folder):
    """Union both folders' tables, offsetting generated IDs to avoid collisions and deduplicating suffix rules."""
    for name in TABLE_SCHEMAS:
        base, generated = (
            pq.read_table(f"{source}/{name}.parquet")
            for source in (base_folder, generated_folder)
        )
        if generated.field(0).type == pa.int64():
            generated = generated.set_column(
                0, generated.field(0), pc.add(generated[0], 2**50)
            )
        if name == "suffix_rules":
            generated = generated.filter(pc.invert(pc.is_in(generated[0], base[0])))
        pq.write_table(
            pa.concat_tables([base.cast(generated.schema), generated]),
            f"{output_folder}/{name}.parquet",
        )


def generate_edge_case_tables(seed=7):
    """Return rows keyed by table name, skewed so one URL makes up about a third of the feeds, lists and fetches."""
    generator = _RowGenerator(seed)
    list_urls = generator.urls + [generator.maybe(generator.url()) for _ in range(600)]
    lines = [(name, line) for name, records in UPLOADS.items() for line in records]
    return {
        "suffix_rules": [
            *((rule, "icann") for rule in SUFFIX_RULES),
            ("pages.test", "private"),
        ],
        "watchlists": [
            (kind, entry) for kind, entries in WATCHLISTS.items() for entry in entries
        ],
        "primary_feed": [generator.primary_report(2**33 - n) for n in range(500)],
        "secondary_feed": [generator.secondary_report(n) for n in range(400)],
        "url_lists": [
            generator.list_row(2**40 + n, url) for n, url in enumerate(list_urls)
        ],
        "upload_lines": generator.sample(
            [(3 * n, *line) for n, line in enumerate(lines)], len(lines)
        ),
        "http_responses": generator.with_copies(
            [generator.fetch(n) for n in generator.sample(range(10**4), 1200)]
        ),
        "dns_records": generator.with_copies(
            [generator.dns_record() for _ in range(2500)]
        )
        + [("old", "old", "A", None, NOON)],
        "tls_handshakes": generator.with_copies(
            [generator.handshake(n) for n in range(200)]
        ),
        "whois_records": generator.with_copies(
            [generator.registration(n) for n in range(70)]
        ),
        "pages": [
            (n, generator.maybe(generator.url()), generator.maybe(generator.page()))
            for n in range(300)
        ],
        "scored_samples": [generator.scored_sample(n) for n in range(300)],
        "sample_attributions": generator.with_copies(
            [row for n in (1, 2, 3, 999) for row in generator.attributions(n)]
        ),
    }


class _RowGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.urls = [
            "".join(
                map(
                    self.choice,
                    (SCHEMES, USERINFO_PREFIXES, [host], PORTS, URL_SUFFIXES),
                )
            )
            for host in HOSTS * 10
        ]
        self.urls += [f"https://{host}" for host in HOSTS] + STANDALONE_URLS

    def one_of(self, *choices):
        return self.choice(choices)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def some(self, choices, max_count):
        return self.choices(choices, k=self.randint(0, max_count))

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 5)

    def url(self):
        return HOT_URL if self.random() < 0.3 else self.choice(self.urls)

    def instant(self):
        return NOON + timedelta(
            hours=self.one_of(0, 1, 12, 13, 40), microseconds=self.one_of(0, 0, 1)
        )

    def page(self):
        return "".join(
            self.some(PAGE_FRAGMENTS, 8) + self.some(ERROR_PAGE_FRAGMENTS, 1)
        )

    def primary_report(self, line_no):
        label = self.one_of(
            "0",
            "1",
            "1.0",
            " +1\xa0",
            "01",
            "1e0",
            "2",
            "-1",
            "0.5",
            "1d",
            "NaN",
            "4294967297",
            "",
        )
        return (
            line_no,
            self.maybe(self.url()),
            self.maybe(label),
            None,
            self.maybe(self.instant()),
        )

    def secondary_report(self, line_no):
        word = self.one_of(
            WORD_BY_LABEL[0],
            WORD_BY_LABEL[1],
            WORD_BY_LABEL[1],
            f" {WORD_BY_LABEL[1].upper()}\t",
            "1",
            "",
            None,
        )
        return line_no, self.maybe(self.url()), word, self.maybe(self.instant())

    def list_row(self, entry_id, url):
        day_offsets = {
            "a_mail.csv": [1],
            "b_mail.csv": [0, 1],
            "a_proxy.csv": [0],
            "zxproxy.csv": [1],
        }
        day_offsets |= {"old/c_mail.csv": [5], "d.CSV": [5]}
        path = self.one_of(*day_offsets)
        modified_at = NOON + timedelta(
            days=self.choice(day_offsets[path]), microseconds=1
        )
        status = self.one_of("200", " 200.9", "2e2", "404", "NA", "9" * 12, "", None)
        return entry_id, path, modified_at, url, self.one_of(0, 1, None), status

    def hop(self, url):
        location = self.one_of(self.url(), self.url(), "/in", "?a", "", " ", None)
        return self.maybe(
            (
                self.maybe(self.one_of(url, self.url())),
                self.one_of(301, 302, 304, 200, None),
                location,
            )
        )

    def fetch(self, fetch_id):
        url = self.url()
        content_type = (
            "Content-Type",
            self.one_of("text/html", "text/html; charset=utf-8", "TEXT/HTML", None),
        )
        return (
            fetch_id,
            url,
            self.maybe(self.one_of(url, self.url())),
            self.one_of(200, 200, 200, 206, 301, 404, 503, 99, None),
            self.maybe([self.hop(url) for _ in range(self.one_of(0, 0, 1, 3))]),
            self.maybe([*self.some(HEADERS, 4), content_type]),
            self.maybe(self.page()),
            self.one_of(self.random(), self.random(), 0.0, NAN, None),
            self.choice([None] * 12 + ERROR_KINDS),
            self.maybe("why"),
            self.instant(),
        )

    def dns_record(self):
        domain = self.choice(DOMAINS)
        qname = (
            self.one_of("", "", "", "default._domainkey.", "_DMARC.", "stray.") + domain
        )
        rtype = self.one_of("A", "mx", "TXT", "TXT", "txt", "NS", "CNAME", "AAAA", " A")
        return (
            domain,
            qname,
            rtype,
            self.one_of("a", "A", "", None, "V=SPF1 x", "v=DMARC1", "v=dkim1"),
            self.instant(),
        )

    def handshake(self, handshake_id):
        name_attributes = [
            ("cn", "a"),
            ("cn", "a"),
            ("cn", "A"),
            ("o", "b"),
            ("o", None),
            None,
        ]
        target = self.one_of(*HOSTS, "hot.pages.test"), self.one_of(443, 443, 8443)
        certificate = (
            self.choice(CERT_EXPIRY_DATES),
            self.maybe(self.some(name_attributes, 2)),
            self.maybe(self.some(name_attributes, 2)),
        )
        error_kind = self.one_of(
            None, None, None, "verification", "protocol", "timeout"
        )
        error_detail = self.one_of(
            "Hostname mismatch", "Certificate has expired; self-signed", "other", None
        )
        return (
            handshake_id,
            *target,
            *certificate,
            error_kind,
            error_detail,
            self.instant(),
        )

    def registration(self, lookup_id):
        dates = [
            None,
            datetime(1970, 1, 1, tzinfo=UTC),
            *(NOON + timedelta(hours=h) for h in (0, 41, 9600, -216)),
        ]
        created = self.maybe(self.some(dates, 3))
        expires = self.maybe(self.some(dates, 3))
        return lookup_id, self.choice(DOMAINS + HOSTS), created, expires, self.instant()

    def scored_sample(self, sample_id):
        scores = self.choices(
            [
                0.0,
                -0.0,
                1.0,
                0.43,
                0.5,
                0.57,
                0.29,
                0.65,
                0.07,
                0.999,
                1.5,
                -0.1,
                NAN,
                None,
            ],
            k=3,
        )
        fold = self.one_of(0, 1, 2, sample_id, None)
        label = self.one_of(0, 1, 0, 1, 2, None)
        return sample_id, self.one_of("a.test", "", None), fold, label, *scores

    def attributions(self, sample_id):
        shap_values = [
            0.0,
            -0.0,
            0.0625,
            -0.0625,
            0.0005,
            0.0125,
            1234.5678,
            -0.25,
            NAN,
            INFINITY,
            None,
        ]
        return [
            (
                sample_id,
                model,
                f"feature_{n}",
                self.maybe(self.random()),
                self.choice(shap_values),
            )
            for model in ("forest", "svm", "ensemble", "Forest")
            for n in range(self.one_of(1, 2, 24))
        ]
