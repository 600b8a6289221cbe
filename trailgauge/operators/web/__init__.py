"""Web-traffic operators.

A ``log`` has the nine raw fields from ``sources.access_log.parse_log``; ``requests`` are typed rows with UTC
timestamps, from ``sources.access_log.parse_requests`` or a loaded request table.
"""
