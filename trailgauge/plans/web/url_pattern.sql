-- The start of a web URL; the group is its host.
SELECT '(?i)^(?:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?(?:[/?#]|$)' AS pattern
