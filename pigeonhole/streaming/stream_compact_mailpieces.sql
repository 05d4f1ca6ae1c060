FROM ${compact_mailpieces}
