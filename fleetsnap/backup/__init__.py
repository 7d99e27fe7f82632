"""Write, repair, verify and prune the tree of dated backups."""
