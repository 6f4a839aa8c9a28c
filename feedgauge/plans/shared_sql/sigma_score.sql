-- How many deviations `value` lies from `mean`, as an expression. It is 0 if that is undefined, and rounded so that a
-- value on the bound stays there.
coalesce(round(abs(value - mean) / nullif(std, 0), 11), 0)
