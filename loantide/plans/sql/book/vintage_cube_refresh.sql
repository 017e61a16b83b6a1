-- The whole cube, marking the months that received rows from July 2019 onward.
SELECT *, month IN (SELECT month FROM cube_loans WHERE loaded_at >= TIMESTAMP '2019-07-01') AS refreshed
FROM vintage_cube
