-- Pollutant and icon codes of each reading with their dictionary labels (unknown codes null).
WITH codes AS (SELECT DISTINCT domain, code, label FROM code_labels)
SELECT r.request_id, r.rec_pos, r.mainus, p.label AS pollutant_label, r.ic, i.label AS icon_label
FROM (@readings@) r
LEFT JOIN codes p ON p.domain = 'pollutant' AND p.code = r.mainus
LEFT JOIN codes i ON i.domain = 'icon' AND i.code = r.ic
