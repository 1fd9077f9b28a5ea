"""Access control: grants, groups, owners, analyst permissions, governed views and access checks."""
