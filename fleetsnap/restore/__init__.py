"""Build install requests from backups and manual install lists, and trace library lineage across clusters."""
