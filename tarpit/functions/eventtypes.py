"""Sensor event types (the log's ``eventid`` values) and the fields each keeps."""

CONNECT = "cowrie.session.connect"
CLOSED = "cowrie.session.closed"
VERSION = "cowrie.client.version"
KEX = "cowrie.client.kex"
LOGIN_OK = "cowrie.login.success"
LOGIN_FAIL = "cowrie.login.failed"
COMMAND = "cowrie.command.input"
COMMAND_FAIL = "cowrie.command.failed"
UPLOAD = "cowrie.session.file_upload"
DOWNLOAD = "cowrie.session.file_download"
TUNNEL = "cowrie.direct-tcpip.request"

LOGINS = (LOGIN_OK, LOGIN_FAIL)
COMMANDS = (COMMAND, COMMAND_FAIL)
TRANSFERS = (UPLOAD, DOWNLOAD)

# Per-type fields kept by normalization; every other type keeps only the
# common fields (id, ts, eventid, session, src_ip, protocol, sensor).
TYPE_FIELDS = {
    "dst_port": (CONNECT,),
    "duration": (CLOSED,),
    "version": (VERSION,),
    "username": LOGINS,
    "password_hash": LOGINS,
    "password_len": LOGINS,
    "input": COMMANDS,
    "filename": (UPLOAD,),
    "shasum": TRANSFERS,
    "url": (DOWNLOAD,),
}

DEFAULT_PROTOCOL = "ssh"
DEFAULT_SENSOR = "honeypot-pi"
