-- Each cell with the estimates of its three levels.
SELECT cell.*, age.estimate AS rate, market.estimate AS prr, vintage.estimate AS crr
FROM apc_cells cell
JOIN apc_effects age ON age.effect = 'age' AND age.level = cell.mob
JOIN apc_effects market ON market.effect = 'period' AND market.level = strftime(cell.month, '%Y%m')::INT
JOIN apc_effects vintage ON vintage.effect = 'cohort' AND vintage.level = strftime(cell.cohort, '%Y%m')::INT
