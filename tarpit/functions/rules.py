"""Rule catalogues as data, and builders that turn them into Column expressions.

Every catalogue is a plain list in evaluation order. Patterns are written
in JavaScript regular-expression syntax, the dialect the rules were first
written in, and translated for Java by :func:`java_regex` so that ``\\b``
only treats ASCII letters, digits and ``_`` as word characters, ``\\s``
covers the Unicode spaces and ``.`` skips exactly the four JavaScript line
terminators.

A caller may pass its own lists of :class:`AttackRule` or
:class:`Signature` to the classifiers in :mod:`tarpit.operators.classify`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarpit.functions import eventtypes as ev

# ---------------------------------------------------------------------------
# Regex dialect translation
# ---------------------------------------------------------------------------

_WORD = "[A-Za-z0-9_]"
_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
_NOT_BOUNDARY = f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))"
# JavaScript's \s set.
_JS_SPACE_SET = r"\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF"
# JavaScript's '.' matches anything but these line terminators.
_JS_DOT = r"[^\n\r\u2028\u2029]"


def java_regex(js: str) -> str:
    """Rewrite a JavaScript pattern so java.util.regex matches the same text."""
    out = []
    i, n, in_class = 0, len(js), False
    while i < n:
        c = js[i]
        if c == "\\" and i + 1 < n:
            nxt = js[i + 1]
            if nxt == "b" and not in_class:
                out.append(_BOUNDARY)
            elif nxt == "B" and not in_class:
                out.append(_NOT_BOUNDARY)
            elif nxt == "s":
                out.append(_JS_SPACE_SET if in_class else f"[{_JS_SPACE_SET}]")
            elif nxt == "/":
                out.append("/")
            else:
                out.append(c + nxt)
            i += 2
            continue
        if in_class:
            if c == "]":
                in_class = False
            out.append(c)
        elif c == "[":
            in_class = True
            out.append(c)
        elif c == ".":
            out.append(_JS_DOT)
        else:
            out.append(c)
        i += 1
    return "".join(out)


# ---------------------------------------------------------------------------
# Match conditions
# ---------------------------------------------------------------------------

# Field selectors. "file_or_url" is the filename when it is not NULL (even
# if empty), else the URL; a missing value is tested as empty text.
FIELDS = ("input", "filename", "file_or_url", "username", "version")


def field_value(name: str) -> Column:
    if name == "file_or_url":
        return F.coalesce(F.col("filename"), F.col("url"), F.lit(""))
    return F.coalesce(F.col(name), F.lit(""))


@dataclass(frozen=True)
class Test:
    """One predicate on an event.

    kind: 'always'; 'regex' (``pattern`` on ``field``, flags 'i' for any case);
    'equals' (``field`` equals ``pattern`` exactly); 'mask_prefix' (the
    username equals the first two characters of the masked password, with
    two NULLs counting as equal).
    """

    kind: str
    field: str | None = None
    pattern: str | None = None
    flags: str = ""

    def column(self) -> Column:
        if self.kind == "always":
            return F.lit(True)
        if self.kind == "equals":
            return F.col(self.field) == F.lit(self.pattern)
        if self.kind == "mask_prefix":
            return F.col("username").eqNullSafe(F.substring(F.col("password_hash"), 1, 2))
        if self.kind == "regex":
            prefix = "(?i)" if "i" in self.flags else ""
            return field_value(self.field).rlike(prefix + java_regex(self.pattern))
        raise ValueError(f"unknown test kind {self.kind}")


ALWAYS = Test("always")


def on_input(pattern: str) -> Test:
    return Test("regex", "input", pattern)


def type_guard(types: tuple[str, ...] | None) -> Column:
    if types is None:
        return F.lit(True)
    return F.col("eventid").isin(*types)


# ---------------------------------------------------------------------------
# ATT&CK techniques: the first matching rule wins
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class AttackRule:
    types: tuple[str, ...]
    test: Test
    technique_id: str
    name: str
    tactic: str

    def condition(self) -> Column:
        return type_guard(self.types) & self.test.column()


_CMD = (ev.COMMAND,)
_FILES = ev.TRANSFERS

# The live catalogue: 26 rules in evaluation order.
LIVE_ATTACK_RULES = [
    AttackRule((ev.CONNECT,), ALWAYS, "T1595.002", "Vulnerability Scanning", "Reconnaissance"),
    AttackRule((ev.VERSION,), ALWAYS, "T1595.001", "Scanning IP Blocks", "Reconnaissance"),
    AttackRule((ev.LOGIN_FAIL,), Test("mask_prefix"), "T1110.004", "Credential Stuffing", "Credential Access"),
    AttackRule((ev.LOGIN_FAIL,), ALWAYS, "T1110.001", "Password Guessing", "Credential Access"),
    AttackRule((ev.LOGIN_OK,), ALWAYS, "T1078", "Valid Accounts", "Initial Access"),
    AttackRule(_CMD, on_input(r"uname|\/proc\/version|\/etc\/os-release"), "T1082", "System Information Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"\/proc\/cpuinfo|lscpu|nproc"), "T1082", "System Information Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"ifconfig|ip addr|ip link|netstat|ss -"), "T1016", "System Network Configuration Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"\bps\b|\/proc\/[0-9]"), "T1057", "Process Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"whoami|id\b|groups\b|w\b|who\b"), "T1033", "System Owner/User Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"crontab|\/etc\/cron"), "T1053.003", "Cron", "Discovery"),
    AttackRule(_CMD, on_input(r"df\b|lsblk|fdisk|mount\b"), "T1082", "System Information Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"free\b|\/proc\/meminfo"), "T1082", "System Information Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"authorized_keys"), "T1098.004", "SSH Authorized Keys", "Persistence"),
    AttackRule(_CMD, on_input(r"nohup|systemctl|service\b"), "T1543", "Create or Modify System Process", "Persistence"),
    AttackRule(_CMD, on_input(r"chattr|lockr"), "T1222.002", "Linux File/Directory Permissions Modification", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"rm -rf|shred|unlink"), "T1070.004", "File Deletion", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"pkill|kill -9"), "T1562.001", "Disable or Modify Tools", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"chmod\s+\+x\s+\.\/\.[^\/]+\/"), "T1564.001", "Hidden Files and Directories", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"TelegramDesktop|tdata|ttyGSM|ttyUSB|smsd|qmuxd|modem"), "T1005", "Data from Local System", "Collection"),
    AttackRule(_CMD, on_input(r"locate\s+[A-F0-9]{8,}"), "T1005", "Data from Local System", "Collection"),
    AttackRule((ev.TUNNEL,), ALWAYS, "T1572", "Protocol Tunneling", "Command and Control"),
    AttackRule(_CMD, on_input(r"[Mm]iner|xmrig|xmr|monero|stratum\+"), "T1496", "Resource Hijacking", "Impact"),
    AttackRule(_FILES, Test("regex", "file_or_url", r"redtail|miner|xmrig"), "T1496", "Resource Hijacking", "Impact"),
    AttackRule(_CMD, ALWAYS, "T1059.004", "Unix Shell", "Execution"),
    AttackRule(_FILES, ALWAYS, "T1570", "Lateral Tool Transfer", "Lateral Movement"),
]

# The historical-backfill catalogue: 22 rules, narrower patterns, and the
# permissions rule ahead of the system-process rule.
BACKFILL_ATTACK_RULES = [
    AttackRule((ev.CONNECT,), ALWAYS, "T1595.002", "Vulnerability Scanning", "Reconnaissance"),
    AttackRule((ev.VERSION,), ALWAYS, "T1595.001", "Scanning IP Blocks", "Reconnaissance"),
    AttackRule((ev.LOGIN_FAIL,), ALWAYS, "T1110.001", "Password Guessing", "Credential Access"),
    AttackRule((ev.LOGIN_OK,), ALWAYS, "T1078", "Valid Accounts", "Initial Access"),
    AttackRule(_CMD, on_input(r"uname|\/proc\/version"), "T1082", "System Information Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"\/proc\/cpuinfo|lscpu"), "T1082", "System Information Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"ifconfig|ip addr"), "T1016", "System Network Configuration Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"\bps\b"), "T1057", "Process Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"whoami|id\b|groups\b|w\b"), "T1033", "System Owner/User Discovery", "Discovery"),
    AttackRule(_CMD, on_input(r"crontab"), "T1053.003", "Cron", "Discovery"),
    AttackRule(_CMD, on_input(r"authorized_keys"), "T1098.004", "SSH Authorized Keys", "Persistence"),
    AttackRule(_CMD, on_input(r"chattr|lockr"), "T1222.002", "Linux File/Directory Permissions Modification", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"nohup|systemctl"), "T1543", "Create or Modify System Process", "Persistence"),
    AttackRule(_CMD, on_input(r"rm -rf|shred"), "T1070.004", "File Deletion", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"pkill|kill -9"), "T1562.001", "Disable or Modify Tools", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"chmod\s+\+x\s+\.\/\.[^\/]+\/"), "T1564.001", "Hidden Files and Directories", "Defense Evasion"),
    AttackRule(_CMD, on_input(r"TelegramDesktop|tdata"), "T1005", "Data from Local System", "Collection"),
    AttackRule((ev.TUNNEL,), ALWAYS, "T1572", "Protocol Tunneling", "Command and Control"),
    AttackRule(_CMD, on_input(r"[Mm]iner|xmrig"), "T1496", "Resource Hijacking", "Impact"),
    AttackRule(_FILES, Test("regex", "file_or_url", r"redtail|miner"), "T1496", "Resource Hijacking", "Impact"),
    AttackRule(_CMD, ALWAYS, "T1059.004", "Unix Shell", "Execution"),
    AttackRule(_FILES, ALWAYS, "T1570", "Lateral Tool Transfer", "Lateral Movement"),
]

ATTACK_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tactic", T.StringType()),
    ]
)


def first_technique(rules: list[AttackRule]) -> Column:
    """struct(id, name, tactic) of the first matching rule, NULL when none does."""
    expr = None
    for r in rules:
        value = F.struct(
            F.lit(r.technique_id).alias("id"), F.lit(r.name).alias("name"), F.lit(r.tactic).alias("tactic")
        )
        cond = F.coalesce(r.condition(), F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast(ATTACK_TYPE))


# ---------------------------------------------------------------------------
# Indicators of compromise: every matching signature, in list order
# ---------------------------------------------------------------------------

IOC_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("reports", T.IntegerType()),
    ]
)
IOC_ARRAY = T.ArrayType(IOC_TYPE)


@dataclass(frozen=True)
class Signature:
    types: tuple[str, ...] | None
    test: Test
    ioc_type: str
    label: str
    severity: str

    def condition(self) -> Column:
        return type_guard(self.types) & self.test.column()


_MIRAI_USER = "345gs5662d34"

# The live list: 12 signatures with event-type guards.
LIVE_SIGNATURES = [
    Signature(ev.LOGINS, Test("equals", "username", _MIRAI_USER), "credential", "Mirai botnet credential", "high"),
    Signature(_CMD, on_input(r"mdrfckr"), "persistence", "mdrfckr SSH backdoor key", "critical"),
    Signature(_FILES, Test("regex", "file_or_url", r"redtail", "i"), "malware", "Redtail cryptominer", "critical"),
    Signature((ev.UPLOAD,), Test("regex", "filename", r"\.arm[0-9]|\.x86_64|\.i686|\.mips"), "malware", "Multi-arch malware dropper", "critical"),
    Signature(_CMD, on_input(r"TelegramDesktop|tdata"), "exfiltration", "Telegram session theft attempt", "high"),
    Signature(_CMD, on_input(r"chmod\s+\+x\s+\.\/\.[^\/]+\/"), "malware", "Hidden directory dropper", "high"),
    Signature(_CMD, on_input(r"authorized_keys"), "persistence", "SSH key injection", "high"),
    Signature(_CMD, on_input(r"grep.*[Mm]iner"), "recon", "Cryptominer recon", "medium"),
    Signature(ev.LOGINS, Test("regex", "username", r"sol|solana"), "credential", "Solana node targeting", "medium"),
    Signature((ev.TUNNEL,), ALWAYS, "c2", "TCP tunnel / proxy attempt", "medium"),
    Signature((ev.VERSION,), Test("regex", "version", r"ZGrab", "i"), "scanner", "ZGrab internet scanner", "low"),
    Signature((ev.UPLOAD,), Test("regex", "filename", r"clean\.sh", "i"), "malware", "Competing malware cleanup script", "high"),
]

# The historical-backfill list: the same 12 in another order, with no
# event-type guard except on the tunnel signature.
BACKFILL_SIGNATURES = [
    Signature(None, on_input(r"mdrfckr"), "persistence", "mdrfckr SSH backdoor key", "critical"),
    Signature(None, Test("regex", "file_or_url", r"redtail", "i"), "malware", "Redtail cryptominer", "critical"),
    Signature(None, Test("regex", "filename", r"\.arm[0-9]|\.x86_64|\.i686|\.mips"), "malware", "Multi-arch malware dropper", "critical"),
    Signature(None, on_input(r"TelegramDesktop|tdata"), "exfiltration", "Telegram session theft attempt", "high"),
    Signature(None, on_input(r"chmod\s+\+x\s+\.\/\.[^\/]+\/"), "malware", "Hidden directory dropper", "high"),
    Signature(None, on_input(r"authorized_keys"), "persistence", "SSH key injection", "high"),
    Signature(None, on_input(r"grep.*[Mm]iner"), "recon", "Cryptominer recon", "medium"),
    Signature(None, Test("regex", "username", r"sol|solana"), "credential", "Solana node targeting", "medium"),
    Signature(None, Test("equals", "username", _MIRAI_USER), "credential", "Mirai botnet credential", "high"),
    Signature((ev.TUNNEL,), ALWAYS, "c2", "TCP tunnel / proxy attempt", "medium"),
    Signature(None, Test("regex", "version", r"ZGrab", "i"), "scanner", "ZGrab internet scanner", "low"),
    Signature(None, Test("regex", "filename", r"clean\.sh", "i"), "malware", "Competing malware cleanup script", "high"),
]


def ioc_literal(ioc_type: str, label: str, severity: str) -> Column:
    return F.struct(
        F.lit(ioc_type).alias("type"),
        F.lit(label).alias("label"),
        F.lit(severity).alias("severity"),
        F.lit(None).cast("int").alias("reports"),
    )


def matching_iocs(signatures: list[Signature]) -> Column:
    """Array of every matching signature's IoC in list order (empty when none match).

    Built from conditional one-element arrays joined with ``concat`` rather
    than a higher-order filter, so it compiles into whole-stage code.
    """
    empty = F.array().cast(IOC_ARRAY)
    parts = [
        F.when(F.coalesce(s.condition(), F.lit(False)), F.array(ioc_literal(s.ioc_type, s.label, s.severity))).otherwise(empty)
        for s in signatures
    ]
    return F.concat(*parts)


def null_if_empty(arr: Column) -> Column:
    """NULL for an empty IoC array; apply in a separate projection so ``arr`` is computed once."""
    return F.when(F.size(arr) > 0, arr).otherwise(F.lit(None).cast(IOC_ARRAY))


# Reputation indicator: appended last when the abuse score exceeds 25.
REPUTATION_THRESHOLD = 25
REPUTATION_BANDS = ((75, "critical"), (50, "high"))
REPUTATION_DEFAULT_SEVERITY = "medium"


def reputation_ioc(score: Column, reports: Column) -> Column:
    """The reputation IoC struct for a score above the threshold, else NULL."""
    severity = F.lit(REPUTATION_DEFAULT_SEVERITY)
    for floor, name in reversed(REPUTATION_BANDS):
        severity = F.when(score >= floor, F.lit(name)).otherwise(severity)
    value = F.struct(
        F.lit("reputation").alias("type"),
        F.concat(F.lit("AbuseIPDB "), score.cast("string"), F.lit("% confidence")).alias("label"),
        severity.alias("severity"),
        reports.cast("int").alias("reports"),
    )
    return F.when(score > REPUTATION_THRESHOLD, value)


def append_ioc(iocs: Column, extra: Column) -> Column:
    """iocs followed by extra (when not NULL); possibly empty, see null_if_empty."""
    empty = F.array().cast(IOC_ARRAY)
    return F.concat(F.coalesce(iocs, empty), F.when(extra.isNull(), empty).otherwise(F.array(extra)))


# ---------------------------------------------------------------------------
# Cloud providers
# ---------------------------------------------------------------------------

# ISP-name patterns, any case, first match wins.
CLOUD_PATTERNS = [
    ("amazon|aws", "AWS"),
    ("google|gcp", "GCP"),
    ("microsoft|azure", "Azure"),
    ("digitalocean", "DigitalOcean"),
    ("linode|akamai", "Linode"),
    ("vultr", "Vultr"),
    ("hetzner", "Hetzner"),
    ("ovh", "OVH"),
    ("cloudflare", "Cloudflare"),
    ("shodan", "Shodan"),
    ("censys", "Censys"),
    ("alibaba", "Alibaba Cloud"),
    ("tencent", "Tencent Cloud"),
    ("huawei", "Huawei Cloud"),
]

# AS numbers of hosting networks; alone they only mean a generic cloud.
CLOUD_AS_NUMBERS = [14618, 16509, 15169, 396982, 8075, 8069, 14061, 63949, 20473, 24940, 16276, 13335, 398324, 398705]
GENERIC_CLOUD = "Cloud/VPS"


def detect_cloud(as_text: Column, isp: Column) -> Column:
    """Provider name from the ISP name, else 'Cloud/VPS' for a listed AS number, else NULL."""
    isp_text = F.coalesce(isp, F.lit(""))
    expr = None
    for pattern, name in CLOUD_PATTERNS:
        cond = isp_text.rlike("(?i)" + java_regex(pattern))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    as_number = F.regexp_extract(F.coalesce(as_text, F.lit("")), r"^AS([0-9]+)", 1).try_cast("long")
    return expr.when(as_number.isin(*CLOUD_AS_NUMBERS), F.lit(GENERIC_CLOUD)).otherwise(F.lit(None).cast("string"))


# ---------------------------------------------------------------------------
# SSH client classes
# ---------------------------------------------------------------------------

# Banners of interactive clients, tested on the lower-cased banner.
HUMAN_CLIENT_PATTERNS = [
    r"^ssh-2\.0-openssh_[89]\.\d+",
    r"^ssh-2\.0-openssh_10\.\d+",
    r"^ssh-2\.0-openssh_for_windows_[89]\.\d+",
    r"^ssh-2\.0-openssh_for_windows_10\.\d+",
    r"^ssh-2\.0-putty_release_",
]
BOT_CLASSES = ("libssh", "paramiko", "golang", "other_bot")


def client_class(version: Column) -> Column:
    v = F.lower(F.coalesce(version, F.lit("")))
    human = None
    for p in HUMAN_CLIENT_PATTERNS:
        c = v.rlike(java_regex(p))
        human = c if human is None else (human | c)
    return (
        F.when(v.contains("libssh"), F.lit("libssh"))
        .when(v.contains("paramiko"), F.lit("paramiko"))
        .when((v == "ssh-2.0-go") | v.startswith("ssh-2.0-go/"), F.lit("golang"))
        .when(human, F.lit("human"))
        .otherwise(F.lit("other_bot"))
    )


# ---------------------------------------------------------------------------
# Session scoring constants
# ---------------------------------------------------------------------------

# Points per IoC severity; any other severity counts 1.
SEVERITY_WEIGHTS = {"low": 1, "medium": 2, "high": 3, "critical": 4}
UNKNOWN_SEVERITY_WEIGHT = 1

# Tactics that make a session worth writing about.
INTERESTING_TACTICS = [
    "Execution",
    "Persistence",
    "Defense Evasion",
    "Discovery",
    "Collection",
    "Command and Control",
    "Lateral Movement",
    "Impact",
]


def cloud_case_sql(as_col: str, isp_col: str) -> str:
    """The cloud rule as a DuckDB CASE expression, built from the same lists (for tests)."""
    whens = [
        f"WHEN regexp_matches(coalesce({isp_col}, ''), '(?i)({pattern})') THEN '{name}'"
        for pattern, name in CLOUD_PATTERNS
    ]
    numbers = ", ".join(str(n) for n in CLOUD_AS_NUMBERS)
    asn = f"TRY_CAST(regexp_extract(coalesce({as_col}, ''), '^AS([0-9]+)', 1) AS BIGINT)"
    return "CASE " + " ".join(whens) + f" WHEN {asn} IN ({numbers}) THEN '{GENERIC_CLOUD}' END"


def client_class_sql(version_col: str) -> str:
    """The client-class rule as a DuckDB CASE expression (for tests)."""
    v = f"lower(coalesce({version_col}, ''))"
    human = " OR ".join(f"regexp_matches({v}, '{p}')" for p in HUMAN_CLIENT_PATTERNS)
    return (
        f"CASE WHEN contains({v}, 'libssh') THEN 'libssh' WHEN contains({v}, 'paramiko') THEN 'paramiko' "
        f"WHEN {v} = 'ssh-2.0-go' OR starts_with({v}, 'ssh-2.0-go/') THEN 'golang' "
        f"WHEN {human} THEN 'human' ELSE 'other_bot' END"
    )
