"""Writers: the enriched index, the debugging text log, the message topic and reply delivery."""
